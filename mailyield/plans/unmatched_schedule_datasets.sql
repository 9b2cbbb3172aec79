-- Scheduled dataset keys without a primary data source, with total and future drop counts.
WITH keys AS (
  SELECT DISTINCT split_part(revenue_pub_id, '.', 1) || '_' || source_code AS dataset
  FROM data_sources WHERE status = 'PRIMARY' AND revenue_pub_id IS NOT NULL AND source_code IS NOT NULL
)
SELECT s.dataset, CAST(count(*) AS BIGINT) AS scheduled_drops,
       CAST(count(*) FILTER (WHERE CAST(s.drop_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 09:00:00') AS BIGINT) AS future_drops
FROM drop_schedule s
WHERE s.dataset IS NULL OR s.dataset NOT IN (SELECT dataset FROM keys)
GROUP BY s.dataset
