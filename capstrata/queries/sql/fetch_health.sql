WITH ${responses}
SELECT ds, count(*) AS responses,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT responses.usable) AS bad_bodies,
       count(*) FILTER (responses.usable) AS usable,
       count(DISTINCT page) AS pages,
       count(DISTINCT page) FILTER (attempt > 1) AS retried_pages,
       count(DISTINCT page) - count(DISTINCT page) FILTER (responses.usable) AS dead_pages,
       count(DISTINCT page) = count(DISTINCT page) FILTER (responses.usable) AS complete,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM responses GROUP BY ds
