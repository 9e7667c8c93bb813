CASE WHEN regexp_full_match(last_updated,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)')
     THEN TRY_CAST(last_updated AS TIMESTAMPTZ) END
