-- Rows stored per report by the daily run; the account tables are undated.
WITH a AS (SELECT max(send_date) AS d FROM drop_results)
SELECT 'creative_loss_report_14d' AS report, a.d AS report_date, CAST((SELECT count(*) FROM (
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
) x) AS BIGINT) AS rows FROM a
UNION ALL
SELECT 'creative_loss_report_30d' AS report, a.d AS report_date, CAST((SELECT count(*) FROM (
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
d AS (
  SELECT dr.*, coalesce(lower(dr.message) LIKE '%dkim%', false) AS dk
  FROM drop_results dr
),
win AS (SELECT d.* FROM d, anchor WHERE d.send_date >= anchor.a - 30 AND d.offer_id IS NOT NULL),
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
  WHERE f.payout_type IS DISTINCT FROM 'CPM' AND f.creative_ecpm < 1 AND f.cost < -2500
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
) x) AS BIGINT) AS rows FROM a
UNION ALL
SELECT 'creative_upcoming_drops' AS report, a.d AS report_date, CAST((SELECT count(*) FROM (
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
) x) AS BIGINT) AS rows FROM a
UNION ALL
SELECT 'offer_loss_report_14d' AS report, a.d AS report_date, CAST((SELECT count(*) FROM (
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
sums AS (
  SELECT d.offer_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(d.delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(coalesce(sum(d.clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(d.opens), 0) AS BIGINT) AS opens,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 14 AND d.offer_id IS NOT NULL
  GROUP BY d.offer_id
),
rated AS (
  SELECT *,
         CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered
              WHEN revenue > 0 THEN CAST('inf' AS DOUBLE)
              WHEN revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm,
         CASE WHEN opens <> 0 THEN CAST(clicks AS DOUBLE) / opens
              WHEN clicks > 0 THEN CAST('inf' AS DOUBLE)
              WHEN clicks < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS ctr
  FROM sums
),
catalog AS (SELECT * FROM offer_catalog WHERE status IS DISTINCT FROM 'Canceled' AND offer_id IS NOT NULL)
SELECT r.offer_id, c.offer_name, r.revenue, r.ecpm, r.delivered, r.opportunity_cost, r.ctr, r.drops,
       c.vertical, c.rep, c.payout_type, c.advertiser, c.delayed_reporting, c.status
FROM rated r LEFT JOIN catalog c ON r.offer_id = c.offer_id
WHERE c.payout_type IS DISTINCT FROM 'CPM' AND r.ecpm < 1 AND r.opportunity_cost < -1000
) x) AS BIGINT) AS rows FROM a
UNION ALL
SELECT 'offer_loss_report_30d' AS report, a.d AS report_date, CAST((SELECT count(*) FROM (
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
sums AS (
  SELECT d.offer_id,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(d.delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(coalesce(sum(d.clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(d.opens), 0) AS BIGINT) AS opens,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor
  WHERE d.send_date >= anchor.a - 30 AND d.offer_id IS NOT NULL
  GROUP BY d.offer_id
),
rated AS (
  SELECT *,
         CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered
              WHEN revenue > 0 THEN CAST('inf' AS DOUBLE)
              WHEN revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm,
         CASE WHEN opens <> 0 THEN CAST(clicks AS DOUBLE) / opens
              WHEN clicks > 0 THEN CAST('inf' AS DOUBLE)
              WHEN clicks < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS ctr
  FROM sums
),
catalog AS (SELECT * FROM offer_catalog WHERE status IS DISTINCT FROM 'Canceled' AND offer_id IS NOT NULL)
SELECT r.offer_id, c.offer_name, r.revenue, r.ecpm, r.delivered, r.opportunity_cost, r.ctr, r.drops,
       c.vertical, c.rep, c.payout_type, c.advertiser, c.delayed_reporting, c.status
FROM rated r LEFT JOIN catalog c ON r.offer_id = c.offer_id
WHERE c.payout_type IS DISTINCT FROM 'CPM' AND r.ecpm < 1 AND r.opportunity_cost < -2500
) x) AS BIGINT) AS rows FROM a
UNION ALL
SELECT 'offer_upcoming_drops' AS report, a.d AS report_date, CAST((SELECT count(*) FROM (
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
) x) AS BIGINT) AS rows FROM a
UNION ALL
SELECT 'account_monthly_trend' AS report, CAST(NULL AS DATE) AS report_date, CAST((SELECT count(*) FROM (
WITH keyed AS (
  SELECT coalesce(o.affiliate_id,
                  CASE WHEN d.affiliate_id LIKE '%.0' THEN left(d.affiliate_id, length(d.affiliate_id) - 2)
                       ELSE d.affiliate_id END) AS affiliate_id,
         CAST(year(d.send_date) AS INTEGER) AS year, CAST(month(d.send_date) AS INTEGER) AS month,
         d.revenue, d.delivered, d.clicks, d.opens
  FROM drop_results d LEFT JOIN affiliate_overrides o ON d.publisher = o.publisher
  WHERE d.send_date >= DATE '2022-01-01'
),
m AS (
  SELECT affiliate_id, year, month,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(opens), 0) AS BIGINT) AS opens
  FROM keyed WHERE affiliate_id IS NOT NULL GROUP BY affiliate_id, year, month
)
SELECT affiliate_id, year, month, revenue, delivered, clicks, opens,
       avg(revenue) OVER w AS rolling_revenue,
       avg(CAST(delivered AS DOUBLE)) OVER w AS rolling_delivered,
       avg(CAST(clicks AS DOUBLE)) OVER w AS rolling_clicks,
       avg(CAST(opens AS DOUBLE)) OVER w AS rolling_opens
FROM m
WINDOW w AS (PARTITION BY affiliate_id ORDER BY year, month ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
) x) AS BIGINT) AS rows
UNION ALL
SELECT 'account_health' AS report, CAST(NULL AS DATE) AS report_date, CAST((SELECT count(*) FROM (
WITH keyed AS (
  SELECT coalesce(o.affiliate_id,
                  CASE WHEN d.affiliate_id LIKE '%.0' THEN left(d.affiliate_id, length(d.affiliate_id) - 2)
                       ELSE d.affiliate_id END) AS affiliate_id,
         CAST(year(d.send_date) AS INTEGER) AS year, CAST(month(d.send_date) AS INTEGER) AS month,
         d.revenue, d.delivered, d.clicks, d.opens
  FROM drop_results d LEFT JOIN affiliate_overrides o ON d.publisher = o.publisher
  WHERE d.send_date >= DATE '2022-01-01'
),
m AS (
  SELECT affiliate_id, year, month,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(delivered), 0) AS BIGINT) AS delivered,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(opens), 0) AS BIGINT) AS opens
  FROM keyed WHERE affiliate_id IS NOT NULL GROUP BY affiliate_id, year, month
),
t AS (
  SELECT *,
         avg(revenue) OVER w AS rolling_revenue,
         avg(CAST(delivered AS DOUBLE)) OVER w AS rolling_delivered,
         avg(CAST(clicks AS DOUBLE)) OVER w AS rolling_clicks,
         avg(CAST(opens AS DOUBLE)) OVER w AS rolling_opens,
         row_number() OVER (PARTITION BY affiliate_id ORDER BY year, month) AS rn
  FROM m
  WINDOW w AS (PARTITION BY affiliate_id ORDER BY year, month ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT *,
         CASE WHEN rolling_delivered <> 0 THEN rolling_revenue / rolling_delivered
              WHEN rolling_revenue > 0 THEN CAST('inf' AS DOUBLE)
              WHEN rolling_revenue < 0 THEN CAST('-inf' AS DOUBLE) END * 1000 AS rolling_ecpm,
         CASE WHEN rolling_opens <> 0 THEN rolling_clicks / rolling_opens
              WHEN rolling_clicks > 0 THEN CAST('inf' AS DOUBLE)
              WHEN rolling_clicks < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS rolling_ctr
  FROM t
),
s AS (
  SELECT *,
         last_value(rolling_revenue IGNORE NULLS) OVER u AS v_rev,
         last_value(rolling_ecpm IGNORE NULLS) OVER u AS v_ecpm,
         last_value(rolling_delivered IGNORE NULLS) OVER u AS v_del
  FROM r WHERE rn > 1
  WINDOW u AS (PARTITION BY affiliate_id ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
p AS (
  SELECT *,
         lag(v_rev) OVER q AS p_rev, lag(v_ecpm) OVER q AS p_ecpm, lag(v_del) OVER q AS p_del
  FROM s WINDOW q AS (PARTITION BY affiliate_id ORDER BY year, month)
),
c AS (
  SELECT *,
         (CASE WHEN p_rev <> 0 THEN CASE WHEN isnan(v_rev / p_rev) THEN NULL ELSE v_rev / p_rev END
               WHEN p_rev = 0 AND v_rev > 0 THEN CAST('inf' AS DOUBLE)
               WHEN p_rev = 0 AND v_rev < 0 THEN CAST('-inf' AS DOUBLE) END - 1) * 100 AS revenue_pct_change,
         (CASE WHEN p_ecpm <> 0 THEN CASE WHEN isnan(v_ecpm / p_ecpm) THEN NULL ELSE v_ecpm / p_ecpm END
               WHEN p_ecpm = 0 AND v_ecpm > 0 THEN CAST('inf' AS DOUBLE)
               WHEN p_ecpm = 0 AND v_ecpm < 0 THEN CAST('-inf' AS DOUBLE) END - 1) * 100 AS ecpm_pct_change,
         (CASE WHEN p_del <> 0 THEN CASE WHEN isnan(v_del / p_del) THEN NULL ELSE v_del / p_del END
               WHEN p_del = 0 AND v_del > 0 THEN CAST('inf' AS DOUBLE)
               WHEN p_del = 0 AND v_del < 0 THEN CAST('-inf' AS DOUBLE) END - 1) * 100 AS delivered_pct_change
  FROM p
),
sc AS (
  SELECT *,
         CAST(CASE WHEN revenue_pct_change >= 10 THEN 0.75 WHEN revenue_pct_change >= 0 THEN 0.5
                   WHEN revenue_pct_change >= -5 THEN 0.0 WHEN revenue_pct_change >= -10 THEN -0.5
                   ELSE -0.75 END AS DOUBLE) AS revenue_score,
         CAST(CASE WHEN ecpm_pct_change >= 0 THEN 0.25 WHEN ecpm_pct_change >= -10 THEN 0.0
                   ELSE -0.25 END AS DOUBLE) AS ecpm_score,
         CAST(CASE WHEN delivered_pct_change >= 0 THEN 0.25 WHEN delivered_pct_change >= -10 THEN 0.0
                   ELSE -0.25 END AS DOUBLE) AS delivered_score
  FROM c
)
SELECT affiliate_id, year, month, revenue, delivered, clicks, opens,
       rolling_revenue, rolling_delivered, rolling_clicks, rolling_opens, rolling_ecpm, rolling_ctr,
       revenue_pct_change, ecpm_pct_change, delivered_pct_change, revenue_score, ecpm_score, delivered_score,
       revenue_score + ecpm_score + delivered_score AS severity_total,
       CASE WHEN revenue_score + ecpm_score + delivered_score >= 0.75 THEN 'High Performing'
            WHEN revenue_score + ecpm_score + delivered_score >= 0.5 THEN 'Average Performing'
            WHEN revenue_score + ecpm_score + delivered_score >= 0.25 THEN 'Stable Performing'
            ELSE 'Low Performing' END AS feedback
FROM sc
) x) AS BIGINT) AS rows
