-- Per-drop eCPM and clicks per thousand delivered.
SELECT send_date, offer_id, creative_id, publisher, revenue, delivered, clicks,
       CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered
            WHEN delivered = 0 AND revenue > 0 THEN CAST('inf' AS DOUBLE)
            WHEN delivered = 0 AND revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS row_ecpm,
       CASE WHEN delivered <> 0 THEN CAST(clicks * 1000 AS DOUBLE) / delivered
            WHEN delivered = 0 AND clicks > 0 THEN CAST('inf' AS DOUBLE)
            WHEN delivered = 0 AND clicks < 0 THEN CAST('-inf' AS DOUBLE) END AS row_clicks_per_mille
FROM drop_results
