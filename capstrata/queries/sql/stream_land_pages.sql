WITH ${best_responses}
SELECT ds, page, best.responses, CASE WHEN usable THEN response_id END AS response_id,
       CASE WHEN usable THEN fetched_at END AS fetched_at, len(elements)::INT AS n_elements
FROM best
