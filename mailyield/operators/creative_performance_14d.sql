-- Per (offer, creative) over the trailing 14 days: exact sums, eCPM and delivered CTR.
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
s AS (
  SELECT d.offer_id, d.creative_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(d.delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(coalesce(sum(d.clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(d.opens), 0) AS BIGINT) AS opens,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 14 AND d.offer_id IS NOT NULL AND d.creative_id IS NOT NULL
  GROUP BY d.offer_id, d.creative_id
)
SELECT offer_id, creative_id, revenue, delivered, opportunity_cost, clicks, opens,
       CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered
            WHEN revenue > 0 THEN CAST('inf' AS DOUBLE) WHEN revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm,
       CASE WHEN delivered <> 0 THEN CAST(clicks AS DOUBLE) / delivered
            WHEN clicks > 0 THEN CAST('inf' AS DOUBLE) WHEN clicks < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS ctr,
       drops
FROM s
