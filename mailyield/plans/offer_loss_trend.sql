-- The 14-day offer loss test at each of the last eight weekly anchors, for offers flagged in any week.
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
weekly AS (
  SELECT d.offer_id, 0 AS weeks_back, CAST(anchor.a - 0 AS DATE) AS window_end,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         coalesce(sum(d.delivered), 0) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor WHERE d.offer_id IS NOT NULL AND d.send_date BETWEEN anchor.a - 14 AND anchor.a - 0
  GROUP BY d.offer_id, anchor.a
  UNION ALL
  SELECT d.offer_id, 1 AS weeks_back, CAST(anchor.a - 7 AS DATE) AS window_end,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         coalesce(sum(d.delivered), 0) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor WHERE d.offer_id IS NOT NULL AND d.send_date BETWEEN anchor.a - 21 AND anchor.a - 7
  GROUP BY d.offer_id, anchor.a
  UNION ALL
  SELECT d.offer_id, 2 AS weeks_back, CAST(anchor.a - 14 AS DATE) AS window_end,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         coalesce(sum(d.delivered), 0) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor WHERE d.offer_id IS NOT NULL AND d.send_date BETWEEN anchor.a - 28 AND anchor.a - 14
  GROUP BY d.offer_id, anchor.a
  UNION ALL
  SELECT d.offer_id, 3 AS weeks_back, CAST(anchor.a - 21 AS DATE) AS window_end,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         coalesce(sum(d.delivered), 0) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor WHERE d.offer_id IS NOT NULL AND d.send_date BETWEEN anchor.a - 35 AND anchor.a - 21
  GROUP BY d.offer_id, anchor.a
  UNION ALL
  SELECT d.offer_id, 4 AS weeks_back, CAST(anchor.a - 28 AS DATE) AS window_end,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         coalesce(sum(d.delivered), 0) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor WHERE d.offer_id IS NOT NULL AND d.send_date BETWEEN anchor.a - 42 AND anchor.a - 28
  GROUP BY d.offer_id, anchor.a
  UNION ALL
  SELECT d.offer_id, 5 AS weeks_back, CAST(anchor.a - 35 AS DATE) AS window_end,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         coalesce(sum(d.delivered), 0) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor WHERE d.offer_id IS NOT NULL AND d.send_date BETWEEN anchor.a - 49 AND anchor.a - 35
  GROUP BY d.offer_id, anchor.a
  UNION ALL
  SELECT d.offer_id, 6 AS weeks_back, CAST(anchor.a - 42 AS DATE) AS window_end,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         coalesce(sum(d.delivered), 0) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor WHERE d.offer_id IS NOT NULL AND d.send_date BETWEEN anchor.a - 56 AND anchor.a - 42
  GROUP BY d.offer_id, anchor.a
  UNION ALL
  SELECT d.offer_id, 7 AS weeks_back, CAST(anchor.a - 49 AS DATE) AS window_end,
         CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         coalesce(sum(d.delivered), 0) AS delivered,
         CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost,
         CAST(count(*) AS BIGINT) AS drops
  FROM drop_results d, anchor WHERE d.offer_id IS NOT NULL AND d.send_date BETWEEN anchor.a - 63 AND anchor.a - 49
  GROUP BY d.offer_id, anchor.a
),
payout AS (
  SELECT offer_id, bool_or(payout_type IS DISTINCT FROM 'CPM') AS payout_passes
  FROM offer_catalog WHERE status IS DISTINCT FROM 'Canceled' AND offer_id IS NOT NULL GROUP BY offer_id
),
rated AS (
  SELECT w.*, CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered
                   WHEN revenue > 0 THEN CAST('inf' AS DOUBLE) WHEN revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS ecpm,
         coalesce(p.payout_passes, true) AS payout_ok
  FROM weekly w LEFT JOIN payout p ON w.offer_id = p.offer_id
),
flags AS (
  SELECT offer_id, weeks_back, window_end, revenue, ecpm, opportunity_cost, drops,
         payout_ok AND coalesce(ecpm < 1, false) AND opportunity_cost < -1000 AS flagged
  FROM rated
),
counted AS (SELECT *, CAST(sum(CAST(flagged AS BIGINT)) OVER (PARTITION BY offer_id) AS BIGINT) AS weeks_flagged FROM flags)
SELECT * FROM counted WHERE weeks_flagged > 0
