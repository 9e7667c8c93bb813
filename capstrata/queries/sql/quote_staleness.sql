WITH ${parsed_raw_records},
ages AS (SELECT ds, (epoch_us(started_at) - epoch_us(quoted_at)) / 1e6 AS age FROM parsed JOIN market_runs USING (ds))
SELECT ds, count(*) AS n_records, count(*) - count(age) AS no_time, count(*) FILTER (age < 0) AS in_future,
       count(*) FILTER (age > 3600) AS over_hour, count(*) FILTER (age > 604800) AS over_week,
       median(age) AS median_age, max(age) AS max_age
FROM ages GROUP BY ds
