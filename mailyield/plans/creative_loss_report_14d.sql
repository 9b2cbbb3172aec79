-- Creatives flagged over the trailing 14 days with offer, segment, one-year, benchmark
-- and content-inventory context; k catalog rows and k inventory rows multiply the rows.
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
d AS (
  SELECT dr.*, coalesce(lower(dr.message) LIKE '%dkim%', false) AS dk
  FROM drop_results dr
),
win AS (SELECT d.* FROM d, anchor WHERE d.send_date >= anchor.a - 14 AND d.offer_id IS NOT NULL),
cre AS (
  SELECT offer_id, creative_id,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS rev,
         coalesce(sum(delivered), 0) AS del,
         coalesce(sum(clicks), 0) AS clk,
         CAST(coalesce(sum(CAST(opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS cost,
         count(*) AS n,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (WHERE dk), 0) AS DOUBLE) AS d_rev,
         coalesce(sum(delivered) FILTER (WHERE dk), 0) AS d_del,
         coalesce(sum(clicks) FILTER (WHERE dk), 0) AS d_clk,
         count(*) FILTER (WHERE dk) AS d_n,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (WHERE NOT dk), 0) AS DOUBLE) AS p_rev,
         coalesce(sum(delivered) FILTER (WHERE NOT dk), 0) AS p_del,
         coalesce(sum(clicks) FILTER (WHERE NOT dk), 0) AS p_clk,
         count(*) FILTER (WHERE NOT dk) AS p_n
  FROM win WHERE creative_id IS NOT NULL
  GROUP BY offer_id, creative_id
),
off AS (
  SELECT offer_id,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS rev,
         coalesce(sum(delivered), 0) AS del,
         coalesce(sum(clicks), 0) AS clk,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (WHERE dk), 0) AS DOUBLE) AS d_rev,
         coalesce(sum(delivered) FILTER (WHERE dk), 0) AS d_del,
         coalesce(sum(clicks) FILTER (WHERE dk), 0) AS d_clk,
         count(*) FILTER (WHERE dk) AS d_n,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (WHERE NOT dk), 0) AS DOUBLE) AS p_rev,
         coalesce(sum(delivered) FILTER (WHERE NOT dk), 0) AS p_del,
         coalesce(sum(clicks) FILTER (WHERE NOT dk), 0) AS p_clk,
         count(*) FILTER (WHERE NOT dk) AS p_n
  FROM win GROUP BY offer_id
),
yr AS (
  SELECT d.offer_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS rev,
         coalesce(sum(d.delivered), 0) AS del,
         coalesce(sum(d.clicks), 0) AS clk
  FROM d, anchor WHERE d.send_date >= anchor.a - 365 AND d.offer_id IS NOT NULL
  GROUP BY d.offer_id
),
vb AS (
  SELECT vertical, coalesce(sum(clicks), 0) AS clk, coalesce(sum(delivered), 0) AS del
  FROM drop_results WHERE vertical IS NOT NULL GROUP BY vertical
),
lists AS (SELECT offer_ids, count(*) AS n FROM content_library WHERE offer_ids IS NOT NULL GROUP BY offer_ids),
tokens AS (SELECT unnest(string_split(trim(replace(offer_ids, '.', ','), ','), ',')) AS token, n FROM lists),
inv AS (SELECT CAST(token AS BIGINT) AS offer_id, n AS content_inventory FROM tokens WHERE regexp_full_match(token, '[0-9]+')),
catalog AS (SELECT * FROM offer_catalog WHERE status IS DISTINCT FROM 'Canceled' AND offer_id IS NOT NULL),
flagged AS (
  SELECT c.*, k.offer_name, k.rep, k.payout_type, k.vertical, k.advertiser, k.delayed_reporting, k.status,
         CASE WHEN c.del <> 0 THEN c.rev * 1000 / c.del
              WHEN c.rev > 0 THEN CAST('inf' AS DOUBLE) WHEN c.rev < 0 THEN CAST('-inf' AS DOUBLE) END AS creative_ecpm,
         CASE WHEN c.del <> 0 THEN CAST(c.clk AS DOUBLE) / c.del
              WHEN c.clk > 0 THEN CAST('inf' AS DOUBLE) WHEN c.clk < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS creative_ctr
  FROM cre c LEFT JOIN catalog k ON c.offer_id = k.offer_id
),
ctx AS (
  SELECT f.*,
         o.rev AS offer_revenue,
         CASE WHEN o.del <> 0 THEN o.rev * 1000 / o.del
              WHEN o.rev > 0 THEN CAST('inf' AS DOUBLE) WHEN o.rev < 0 THEN CAST('-inf' AS DOUBLE) END AS offer_ecpm,
         CASE WHEN o.del <> 0 THEN CAST(o.clk AS DOUBLE) / o.del
              WHEN o.clk > 0 THEN CAST('inf' AS DOUBLE) WHEN o.clk < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS offer_ctr,
         CASE WHEN f.d_n = 0 THEN NULL WHEN f.d_del <> 0 THEN f.d_rev * 1000 / f.d_del
              WHEN f.d_rev > 0 THEN CAST('inf' AS DOUBLE) WHEN f.d_rev < 0 THEN CAST('-inf' AS DOUBLE) END AS dkim_creative_ecpm,
         CASE WHEN f.p_n = 0 THEN NULL WHEN f.p_del <> 0 THEN f.p_rev * 1000 / f.p_del
              WHEN f.p_rev > 0 THEN CAST('inf' AS DOUBLE) WHEN f.p_rev < 0 THEN CAST('-inf' AS DOUBLE) END AS non_dkim_creative_ecpm,
         CASE WHEN o.d_n = 0 THEN NULL WHEN o.d_del <> 0 THEN o.d_rev * 1000 / o.d_del
              WHEN o.d_rev > 0 THEN CAST('inf' AS DOUBLE) WHEN o.d_rev < 0 THEN CAST('-inf' AS DOUBLE) END AS dkim_ecpm,
         CASE WHEN o.p_n = 0 THEN NULL WHEN o.p_del <> 0 THEN o.p_rev * 1000 / o.p_del
              WHEN o.p_rev > 0 THEN CAST('inf' AS DOUBLE) WHEN o.p_rev < 0 THEN CAST('-inf' AS DOUBLE) END AS non_dkim_ecpm,
         CASE WHEN f.d_n = 0 THEN NULL WHEN f.d_del <> 0 THEN CAST(f.d_clk AS DOUBLE) / f.d_del * 100
              WHEN f.d_clk > 0 THEN CAST('inf' AS DOUBLE) WHEN f.d_clk < 0 THEN CAST('-inf' AS DOUBLE) END AS dkim_creative_ctr,
         CASE WHEN f.p_n = 0 THEN NULL WHEN f.p_del <> 0 THEN CAST(f.p_clk AS DOUBLE) / f.p_del * 100
              WHEN f.p_clk > 0 THEN CAST('inf' AS DOUBLE) WHEN f.p_clk < 0 THEN CAST('-inf' AS DOUBLE) END AS non_dkim_creative_ctr,
         CASE WHEN o.d_n = 0 THEN NULL WHEN o.d_del <> 0 THEN CAST(o.d_clk AS DOUBLE) / o.d_del * 100
              WHEN o.d_clk > 0 THEN CAST('inf' AS DOUBLE) WHEN o.d_clk < 0 THEN CAST('-inf' AS DOUBLE) END AS dkim_ctr,
         CASE WHEN o.p_n = 0 THEN NULL WHEN o.p_del <> 0 THEN CAST(o.p_clk AS DOUBLE) / o.p_del * 100
              WHEN o.p_clk > 0 THEN CAST('inf' AS DOUBLE) WHEN o.p_clk < 0 THEN CAST('-inf' AS DOUBLE) END AS non_dkim_ctr,
         CASE WHEN y.del <> 0 THEN y.rev * 1000 / y.del
              WHEN y.rev > 0 THEN CAST('inf' AS DOUBLE) WHEN y.rev < 0 THEN CAST('-inf' AS DOUBLE) END AS year_offer_ecpm,
         CASE WHEN y.del <> 0 THEN CAST(y.clk * 100 AS DOUBLE) / y.del
              WHEN y.clk > 0 THEN CAST('inf' AS DOUBLE) WHEN y.clk < 0 THEN CAST('-inf' AS DOUBLE) END AS year_offer_ctr,
         CASE WHEN v.del <> 0 THEN CAST(v.clk AS DOUBLE) / v.del
              WHEN v.clk > 0 THEN CAST('inf' AS DOUBLE) WHEN v.clk < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS vertical_ctr,
         i.content_inventory
  FROM flagged f
  LEFT JOIN off o ON f.offer_id = o.offer_id
  LEFT JOIN yr y ON f.offer_id = y.offer_id
  LEFT JOIN vb v ON f.vertical = v.vertical
  LEFT JOIN inv i ON f.offer_id = i.offer_id
  WHERE f.payout_type IS DISTINCT FROM 'CPM' AND f.creative_ecpm < 1 AND f.cost < -1000
)
SELECT offer_id, offer_name, creative_id, rev AS creative_revenue, offer_revenue, offer_ecpm, creative_ecpm,
       CASE WHEN isnan(creative_ecpm - offer_ecpm) THEN NULL ELSE creative_ecpm - offer_ecpm END AS ecpm_gap,
       dkim_creative_ecpm, non_dkim_creative_ecpm, dkim_ecpm, non_dkim_ecpm, offer_ctr, creative_ctr,
       CASE WHEN isnan(creative_ctr - offer_ctr) THEN NULL ELSE creative_ctr - offer_ctr END AS ctr_gap,
       dkim_creative_ctr, non_dkim_creative_ctr, dkim_ctr, non_dkim_ctr,
       CAST(content_inventory AS BIGINT) AS content_inventory, year_offer_ecpm, year_offer_ctr, vertical_ctr,
       CAST(del AS BIGINT) AS delivered, cost AS opportunity_cost, CAST(n AS BIGINT) AS drops,
       vertical, rep, payout_type, advertiser, delayed_reporting, status
FROM ctx
