-- Each creative's eCPM by week since its first drop.
WITH firsts AS (
  SELECT offer_id, creative_id, min(send_date) AS first_drop_date FROM drop_results
  WHERE offer_id IS NOT NULL AND creative_id IS NOT NULL GROUP BY ALL
), weekly AS (
  SELECT f.offer_id, f.creative_id, first_drop_date, CAST((send_date - first_drop_date) // 7 AS INTEGER) AS week,
         count(*) AS drops, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(delivered), 0) AS BIGINT) AS delivered
  FROM drop_results d JOIN firsts f ON d.offer_id = f.offer_id AND d.creative_id = f.creative_id GROUP BY ALL
), rated AS (
  SELECT *, CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered WHEN revenue > 0 THEN 'inf'::DOUBLE
                 WHEN revenue < 0 THEN '-inf'::DOUBLE END AS ecpm FROM weekly
)
SELECT r.*, CASE WHEN isnan(r.ecpm - z.ecpm) THEN NULL ELSE r.ecpm - z.ecpm END AS ecpm_change
FROM rated r JOIN rated z ON r.offer_id = z.offer_id AND r.creative_id = z.creative_id AND z.week = 0
