-- The newest send date, its MM-DD-YY label and the window start dates.
WITH a AS (SELECT max(send_date) AS anchor_date FROM drop_results)
SELECT anchor_date, strftime(anchor_date, '%m-%d-%y') AS report_label,
       CAST(anchor_date - INTERVAL 14 DAY AS DATE) AS start_14d, CAST(anchor_date - INTERVAL 30 DAY AS DATE) AS start_30d,
       CAST(anchor_date - INTERVAL 120 DAY AS DATE) AS start_120d, CAST(anchor_date - INTERVAL 365 DAY AS DATE) AS start_365d
FROM a
