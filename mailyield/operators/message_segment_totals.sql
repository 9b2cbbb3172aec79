-- DKIM warm-up versus production totals over the trailing 30 days.
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
s AS (
  SELECT CASE WHEN coalesce(lower(d.message) LIKE '%dkim%', false) THEN 'DKIM' ELSE 'production' END AS segment,
         CAST(count(*) AS BIGINT) AS drops,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(d.delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(d.clicks), 0) AS BIGINT) AS clicks
  FROM drop_results d, anchor WHERE d.send_date >= anchor.a - 30
  GROUP BY 1
)
SELECT segment, drops, revenue, delivered, clicks,
       CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered
            WHEN revenue > 0 THEN CAST('inf' AS DOUBLE) WHEN revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm,
       CASE WHEN delivered <> 0 THEN CAST(clicks AS DOUBLE) / delivered
            WHEN clicks > 0 THEN CAST('inf' AS DOUBLE) WHEN clicks < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS ctr
FROM s
