-- Every 14-day (offer, creative) against its offer (null-creative drops included at offer grain).
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
w AS (SELECT d.* FROM drop_results d, anchor WHERE d.send_date >= anchor.a - 14 AND d.offer_id IS NOT NULL),
c AS (SELECT offer_id, creative_id, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS rev,
             coalesce(sum(delivered), 0) AS del, coalesce(sum(clicks), 0) AS clk
      FROM w WHERE creative_id IS NOT NULL GROUP BY offer_id, creative_id),
o AS (SELECT offer_id, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS rev,
             coalesce(sum(delivered), 0) AS del, coalesce(sum(clicks), 0) AS clk
      FROM w GROUP BY offer_id),
r AS (
  SELECT c.offer_id, c.creative_id,
         CASE WHEN c.del <> 0 THEN c.rev * 1000 / c.del
              WHEN c.rev > 0 THEN CAST('inf' AS DOUBLE) WHEN c.rev < 0 THEN CAST('-inf' AS DOUBLE) END AS creative_ecpm,
         CASE WHEN o.del <> 0 THEN o.rev * 1000 / o.del
              WHEN o.rev > 0 THEN CAST('inf' AS DOUBLE) WHEN o.rev < 0 THEN CAST('-inf' AS DOUBLE) END AS offer_ecpm,
         CASE WHEN c.del <> 0 THEN CAST(c.clk AS DOUBLE) / c.del
              WHEN c.clk > 0 THEN CAST('inf' AS DOUBLE) WHEN c.clk < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS creative_ctr,
         CASE WHEN o.del <> 0 THEN CAST(o.clk AS DOUBLE) / o.del
              WHEN o.clk > 0 THEN CAST('inf' AS DOUBLE) WHEN o.clk < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS offer_ctr
  FROM c JOIN o ON c.offer_id = o.offer_id
)
SELECT offer_id, creative_id, creative_ecpm, offer_ecpm,
       CASE WHEN isnan(creative_ecpm - offer_ecpm) THEN NULL ELSE creative_ecpm - offer_ecpm END AS ecpm_gap,
       creative_ctr, offer_ctr,
       CASE WHEN isnan(creative_ctr - offer_ctr) THEN NULL ELSE creative_ctr - offer_ctr END AS ctr_gap
FROM r
