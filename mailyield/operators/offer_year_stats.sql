-- Per offer over the trailing 365 days: eCPM and delivered CTR (clicks*100/delivered).
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
s AS (
  SELECT d.offer_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(d.delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(d.clicks), 0) AS BIGINT) AS clicks
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 365 AND d.offer_id IS NOT NULL
  GROUP BY d.offer_id
)
SELECT offer_id, revenue, delivered, clicks,
       CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered
            WHEN revenue > 0 THEN CAST('inf' AS DOUBLE) WHEN revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS year_offer_ecpm,
       CASE WHEN delivered <> 0 THEN CAST(clicks * 100 AS DOUBLE) / delivered
            WHEN clicks > 0 THEN CAST('inf' AS DOUBLE) WHEN clicks < 0 THEN CAST('-inf' AS DOUBLE) END AS year_offer_ctr
FROM s
