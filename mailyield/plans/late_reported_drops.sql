-- Per offer, drops reported more than 168 hours after their send date's midnight.
WITH l AS (
  SELECT offer_id, revenue, epoch_us(reported_at) - epoch_us(CAST(send_date AS TIMESTAMP)) AS lag_us
  FROM drop_results WHERE offer_id IS NOT NULL
)
SELECT offer_id, CAST(count(*) AS BIGINT) AS drops,
       CAST(count(*) FILTER (WHERE lag_us > 168 * 3600000000) AS BIGINT) AS late_drops,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (WHERE lag_us > 168 * 3600000000), 0) AS DOUBLE) AS late_revenue,
       CAST(max(floor(lag_us / 3600000000)) AS BIGINT) AS max_lag_hours
FROM l GROUP BY offer_id
