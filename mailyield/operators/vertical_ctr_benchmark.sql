-- Delivered CTR per exact vertical text over every date.
SELECT vertical,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(delivered), 0) AS BIGINT) AS delivered,
       CASE WHEN coalesce(sum(delivered), 0) <> 0 THEN CAST(coalesce(sum(clicks), 0) AS DOUBLE) / sum(delivered)
            WHEN coalesce(sum(clicks), 0) > 0 THEN CAST('inf' AS DOUBLE)
            WHEN coalesce(sum(clicks), 0) < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS vertical_ctr,
       CAST(count(*) AS BIGINT) AS drops
FROM drop_results WHERE vertical IS NOT NULL GROUP BY vertical
