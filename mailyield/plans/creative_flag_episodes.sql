-- Runs of days on which a creative failed the 14-day loss test, by testing every day of the year.
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
never AS (
  SELECT offer_id FROM offer_catalog WHERE status IS DISTINCT FROM 'Canceled' AND offer_id IS NOT NULL
  GROUP BY offer_id HAVING bool_and(payout_type IS NOT DISTINCT FROM 'CPM')
), used AS (
  SELECT * FROM drop_results WHERE offer_id IS NOT NULL AND creative_id IS NOT NULL AND offer_id NOT IN (SELECT offer_id FROM never)
), days AS (SELECT CAST(a - n AS DATE) AS t FROM anchor, (SELECT CAST(unnest(range(0, 366)) AS INTEGER) AS n)),
flagged AS (
  SELECT offer_id, creative_id, t FROM days JOIN used ON send_date BETWEEN t - 14 AND t GROUP BY ALL
  HAVING sum(CAST(opportunity_cost AS DECIMAL(38, 2))) < -1000
     AND coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) * 1000 < coalesce(sum(delivered), 0)
), runs AS (
  SELECT *, t - CAST(row_number() OVER (PARTITION BY offer_id, creative_id ORDER BY t) AS INTEGER) AS run FROM flagged
), episodes AS (
  SELECT offer_id, creative_id, min(t) AS first_flagged, max(t) AS last_flagged, CAST(count(*) AS INTEGER) AS days
  FROM runs GROUP BY offer_id, creative_id, run
)
SELECT e.*, last_flagged = any_value(a) AS still_flagged, count(d.send_date) AS drops_after,
       CAST(coalesce(sum(CAST(d.opportunity_cost AS DECIMAL(38, 2))), 0) AS DOUBLE) AS opportunity_cost_after
FROM episodes e CROSS JOIN anchor LEFT JOIN used d
  ON d.offer_id = e.offer_id AND d.creative_id = e.creative_id AND d.send_date > first_flagged AND d.send_date <= last_flagged
GROUP BY e.offer_id, e.creative_id, first_flagged, last_flagged, days
