-- Upcoming drops of flagged creatives and offers per analyst and report.
WITH c AS (
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
catalog AS (SELECT * FROM offer_catalog WHERE status IS DISTINCT FROM 'Canceled' AND offer_id IS NOT NULL),
w AS (
  SELECT d.offer_id, d.creative_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))) FILTER (WHERE d.send_date >= anchor.a - 14), 0) AS DOUBLE) AS rev14,
         coalesce(sum(d.delivered) FILTER (WHERE d.send_date >= anchor.a - 14), 0) AS del14,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))) FILTER (WHERE d.send_date >= anchor.a - 14), 0) AS DOUBLE) AS cost14,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS rev30,
         coalesce(sum(d.delivered), 0) AS del30,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS cost30
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 30 AND d.offer_id IS NOT NULL AND d.creative_id IS NOT NULL
  GROUP BY d.offer_id, d.creative_id
),
rated AS (
  SELECT *,
         CASE WHEN del14 <> 0 THEN rev14 * 1000 / del14 WHEN rev14 > 0 THEN CAST('inf' AS DOUBLE)
              WHEN rev14 < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm14,
         CASE WHEN del30 <> 0 THEN rev30 * 1000 / del30 WHEN rev30 > 0 THEN CAST('inf' AS DOUBLE)
              WHEN rev30 < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm30
  FROM w
),
flagged AS (
  SELECT DISTINCT r.creative_id FROM rated r LEFT JOIN catalog c ON r.offer_id = c.offer_id
  WHERE c.payout_type IS DISTINCT FROM 'CPM'
    AND ((r.ecpm14 < 1 AND r.cost14 < -1000) OR (r.ecpm30 < 1 AND r.cost30 < -2500))
),
owners AS (
  SELECT split_part(revenue_pub_id, '.', 1) || '_' || source_code AS dataset, analyst, emailer, publisher
  FROM data_sources WHERE status = 'PRIMARY' AND revenue_pub_id IS NOT NULL AND source_code IS NOT NULL
),
hs AS (
  SELECT d.publisher, d.offer_id, d.creative_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(d.delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 120 AND d.publisher IS NOT NULL AND d.offer_id IS NOT NULL AND d.creative_id IS NOT NULL
  GROUP BY d.publisher, d.offer_id, d.creative_id
),
vb AS (SELECT vertical, coalesce(sum(clicks), 0) AS clk, coalesce(sum(delivered), 0) AS del
       FROM drop_results WHERE vertical IS NOT NULL GROUP BY vertical),
hist AS (
  SELECT hs.*,
         CASE WHEN hs.delivered <> 0 THEN hs.revenue * 1000 / hs.delivered WHEN hs.revenue > 0 THEN CAST('inf' AS DOUBLE)
              WHEN hs.revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS creative_ecpm,
         CASE WHEN v.del <> 0 THEN CAST(v.clk AS DOUBLE) / v.del WHEN v.clk > 0 THEN CAST('inf' AS DOUBLE)
              WHEN v.clk < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS vertical_ctr
  FROM hs LEFT JOIN catalog c ON hs.offer_id = c.offer_id LEFT JOIN vb v ON c.vertical = v.vertical
),
reps AS (SELECT CAST(offer_id AS VARCHAR) AS key, rep FROM catalog),
using_flagged AS (
  SELECT * FROM drop_schedule s
  WHERE CAST(s.drop_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 09:00:00'
    AND EXISTS (SELECT 1 FROM flagged f WHERE contains(s.creative_id, f.creative_id))
)
SELECT s.drop_date, s.dataset, s.drop_slot, s.send_strategy, s.campaign_id, s.creative_id, s.content_type,
       h.revenue, h.delivered, h.creative_ecpm, h.opportunity_cost, h.vertical_ctr, o.analyst, r.rep, o.emailer
FROM using_flagged s
JOIN owners o ON s.dataset = o.dataset
LEFT JOIN hist h ON h.publisher = o.publisher AND h.offer_id = s.offer_id AND h.creative_id = s.creative_id
LEFT JOIN reps r ON split_part(s.campaign_id, '-', 1) = r.key
),
o AS (
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
catalog AS (SELECT * FROM offer_catalog WHERE status IS DISTINCT FROM 'Canceled' AND offer_id IS NOT NULL),
w AS (
  SELECT d.offer_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))) FILTER (WHERE d.send_date >= anchor.a - 14), 0) AS DOUBLE) AS rev14,
         coalesce(sum(d.delivered) FILTER (WHERE d.send_date >= anchor.a - 14), 0) AS del14,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))) FILTER (WHERE d.send_date >= anchor.a - 14), 0) AS DOUBLE) AS cost14,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS rev30,
         coalesce(sum(d.delivered), 0) AS del30,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS cost30
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 30 AND d.offer_id IS NOT NULL
  GROUP BY d.offer_id
),
rated AS (
  SELECT *,
         CASE WHEN del14 <> 0 THEN rev14 * 1000 / del14 WHEN rev14 > 0 THEN CAST('inf' AS DOUBLE)
              WHEN rev14 < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm14,
         CASE WHEN del30 <> 0 THEN rev30 * 1000 / del30 WHEN rev30 > 0 THEN CAST('inf' AS DOUBLE)
              WHEN rev30 < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm30
  FROM w
),
flagged AS (
  SELECT DISTINCT r.offer_id FROM rated r LEFT JOIN catalog c ON r.offer_id = c.offer_id
  WHERE c.payout_type IS DISTINCT FROM 'CPM'
    AND ((r.ecpm14 < 1 AND r.cost14 < -1000) OR (r.ecpm30 < 1 AND r.cost30 < -2500))
),
owners AS (
  SELECT split_part(revenue_pub_id, '.', 1) || '_' || source_code AS dataset, analyst, emailer, publisher
  FROM data_sources WHERE status = 'PRIMARY' AND revenue_pub_id IS NOT NULL AND source_code IS NOT NULL
),
hs AS (
  SELECT d.publisher, d.offer_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(d.delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         coalesce(sum(d.clicks), 0) AS clicks, coalesce(sum(d.opens), 0) AS opens
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 30 AND d.publisher IS NOT NULL AND d.offer_id IS NOT NULL
  GROUP BY d.publisher, d.offer_id
),
hist AS (
  SELECT hs.*,
         CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered WHEN revenue > 0 THEN CAST('inf' AS DOUBLE)
              WHEN revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm,
         CASE WHEN opens <> 0 THEN CAST(clicks AS DOUBLE) / opens WHEN clicks > 0 THEN CAST('inf' AS DOUBLE)
              WHEN clicks < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS ctr
  FROM hs LEFT JOIN catalog c ON hs.offer_id = c.offer_id
),
reps AS (SELECT CAST(offer_id AS VARCHAR) AS key, rep FROM catalog)
SELECT s.drop_date, s.dataset, s.drop_slot, s.send_strategy, s.campaign_id,
       h.revenue, h.ecpm, h.delivered, h.opportunity_cost, h.ctr, o.analyst, r.rep, o.emailer
FROM drop_schedule s
JOIN owners o ON s.dataset = o.dataset
LEFT JOIN hist h ON h.publisher = o.publisher AND h.offer_id = s.offer_id
LEFT JOIN reps r ON split_part(s.campaign_id, '-', 1) = r.key
WHERE CAST(s.drop_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 09:00:00'
  AND s.offer_id IN (SELECT offer_id FROM flagged)
),
t AS (SELECT analyst, dataset, drop_date, 'creative' AS report FROM c
      UNION ALL SELECT analyst, dataset, drop_date, 'offer' AS report FROM o)
SELECT analyst, report, CAST(count(*) AS BIGINT) AS upcoming_drops, CAST(count(DISTINCT dataset) AS BIGINT) AS datasets,
       min(drop_date) AS first_drop_date
FROM t GROUP BY analyst, report
