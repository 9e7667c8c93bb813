CASE WHEN market_cap >= 1e9 THEN 'highcap' WHEN market_cap < 1e9 THEN 'lowcap' END
