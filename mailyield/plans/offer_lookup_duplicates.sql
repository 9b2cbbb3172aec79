-- Offer ids with two or more catalog rows.
SELECT offer_id, CAST(count(*) AS BIGINT) AS catalog_rows,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'Canceled') AS BIGINT) AS active_rows,
       CAST(count(DISTINCT status) AS BIGINT) AS statuses,
       CAST(count(DISTINCT rep) AS BIGINT) AS reps
FROM offer_catalog WHERE offer_id IS NOT NULL GROUP BY offer_id HAVING count(*) >= 2
