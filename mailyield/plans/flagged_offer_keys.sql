-- Distinct offer ids flagged in either offer loss window, with the windows.
WITH a AS (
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
),
b AS (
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
),
t AS (SELECT offer_id, true AS s, false AS l FROM a UNION ALL SELECT offer_id, false, true FROM b)
SELECT offer_id, bool_or(s) AS in_14d, bool_or(l) AS in_30d FROM t GROUP BY offer_id
