-- Per (publisher, offer, creative) over the trailing 120 days, once per active catalog row,
-- with the catalog vertical's all-date delivered CTR.
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
s AS (
  SELECT d.publisher, d.offer_id, d.creative_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(d.delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(coalesce(sum(d.clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(d.opens), 0) AS BIGINT) AS opens
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 120 AND d.publisher IS NOT NULL AND d.offer_id IS NOT NULL AND d.creative_id IS NOT NULL
  GROUP BY d.publisher, d.offer_id, d.creative_id
),
vb AS (SELECT vertical, coalesce(sum(clicks), 0) AS clk, coalesce(sum(delivered), 0) AS del
       FROM drop_results WHERE vertical IS NOT NULL GROUP BY vertical),
catalog AS (SELECT offer_id, vertical FROM offer_catalog WHERE status IS DISTINCT FROM 'Canceled' AND offer_id IS NOT NULL)
SELECT s.publisher, s.offer_id, s.creative_id, s.revenue, s.delivered, s.opportunity_cost, s.clicks, s.opens,
       CASE WHEN s.opens <> 0 THEN CAST(s.clicks AS DOUBLE) / s.opens
            WHEN s.clicks > 0 THEN CAST('inf' AS DOUBLE) WHEN s.clicks < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS creative_ctr,
       CASE WHEN s.delivered <> 0 THEN s.revenue * 1000 / s.delivered
            WHEN s.revenue > 0 THEN CAST('inf' AS DOUBLE) WHEN s.revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS creative_ecpm,
       c.vertical,
       CASE WHEN v.del <> 0 THEN CAST(v.clk AS DOUBLE) / v.del
            WHEN v.clk > 0 THEN CAST('inf' AS DOUBLE) WHEN v.clk < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS vertical_ctr
FROM s LEFT JOIN catalog c ON s.offer_id = c.offer_id LEFT JOIN vb v ON c.vertical = v.vertical
