-- Every (future drop, flagged creative id it contains) pair.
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
)
SELECT s.drop_date, s.dataset, s.campaign_id, s.creative_id, f.creative_id AS flagged_creative_id,
       s.creative_id = f.creative_id AS exact_match
FROM drop_schedule s JOIN flagged f ON contains(s.creative_id, f.creative_id)
WHERE CAST(s.drop_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 09:00:00'
