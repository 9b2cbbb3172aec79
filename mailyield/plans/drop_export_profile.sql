-- One-row quality profile of the drop results export.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drop_results)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE offer_id IS NULL) AS BIGINT) AS null_offer_id,
       CAST(count(*) FILTER (WHERE creative_id IS NULL) AS BIGINT) AS null_creative_id,
       CAST(count(*) FILTER (WHERE publisher IS NULL) AS BIGINT) AS null_publisher,
       CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_revenue,
       CAST(count(*) FILTER (WHERE delivered IS NULL) AS BIGINT) AS null_delivered,
       CAST(count(*) FILTER (WHERE delivered = 0) AS BIGINT) AS zero_delivered,
       CAST(count(*) FILTER (WHERE delivered = 0 AND revenue IS NOT NULL AND revenue <> 0) AS BIGINT) AS revenue_without_delivery,
       CAST(count(*) FILTER (WHERE clicks > opens) AS BIGINT) AS clicks_over_opens,
       min(send_date) AS min_send_date, max(send_date) AS max_send_date,
       CAST(max(floor((epoch_us(reported_at) - epoch_us(CAST(send_date AS TIMESTAMP))) / 86400000000)) AS BIGINT)
         AS max_report_lag_days
FROM drop_results
