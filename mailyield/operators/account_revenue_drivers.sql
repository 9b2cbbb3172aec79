-- Change of each offer's revenue between an account's months with drops, split into volume and yield.
WITH keyed AS (
  SELECT coalesce(o.affiliate_id, regexp_replace(d.affiliate_id, '\.0$', '')) AS affiliate_id, year(send_date) * 12 + month(send_date) - 1 AS m,
         offer_id, revenue, delivered
  FROM drop_results d LEFT JOIN affiliate_overrides o ON d.publisher = o.publisher WHERE send_date >= DATE '2022-01-01'
), sums AS (
  SELECT affiliate_id, m, offer_id, coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS revenue, coalesce(sum(delivered), 0) AS delivered
  FROM keyed WHERE affiliate_id IS NOT NULL GROUP BY ALL
), months AS (
  SELECT affiliate_id, m, lag(m) OVER (PARTITION BY affiliate_id ORDER BY m) AS p FROM (SELECT DISTINCT affiliate_id, m FROM sums)
), offers AS (
  SELECT DISTINCT t.affiliate_id, t.m, t.p, s.offer_id FROM months t JOIN sums s ON s.affiliate_id = t.affiliate_id AND s.m IN (t.m, t.p) WHERE t.p IS NOT NULL
), pairs AS (
  SELECT o.*, CAST(coalesce(a.revenue, 0) AS DOUBLE) AS r, CAST(coalesce(b.revenue, 0) AS DOUBLE) AS pr,
         CAST(coalesce(a.delivered, 0) AS BIGINT) AS d, CAST(coalesce(b.delivered, 0) AS BIGINT) AS pd
  FROM offers o
  LEFT JOIN sums a ON a.affiliate_id = o.affiliate_id AND a.m = o.m AND a.offer_id IS NOT DISTINCT FROM o.offer_id
  LEFT JOIN sums b ON b.affiliate_id = o.affiliate_id AND b.m = o.p AND b.offer_id IS NOT DISTINCT FROM o.offer_id
), effects AS (SELECT *, CASE WHEN d = 0 OR pd = 0 THEN r - pr ELSE (d - pd) * pr / pd END AS volume FROM pairs)
SELECT affiliate_id, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, offer_id, r AS revenue, pr AS previous_revenue,
       d AS delivered, pd AS previous_delivered, r - pr AS revenue_change, volume AS volume_effect, r - pr - volume AS yield_effect
FROM effects
