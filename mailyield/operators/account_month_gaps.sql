-- Account months whose previous month with drops lies more than one calendar month back.
WITH keyed AS (
  SELECT coalesce(o.affiliate_id,
                  CASE WHEN d.affiliate_id LIKE '%.0' THEN left(d.affiliate_id, length(d.affiliate_id) - 2)
                       ELSE d.affiliate_id END) AS affiliate_id,
         CAST(year(d.send_date) AS INTEGER) AS year, CAST(month(d.send_date) AS INTEGER) AS month
  FROM drop_results d LEFT JOIN affiliate_overrides o ON d.publisher = o.publisher
  WHERE d.send_date >= DATE '2022-01-01'
),
m AS (SELECT DISTINCT affiliate_id, year, month FROM keyed WHERE affiliate_id IS NOT NULL),
l AS (
  SELECT affiliate_id, year, month,
         lag(year) OVER w AS previous_year, lag(month) OVER w AS previous_month
  FROM m WINDOW w AS (PARTITION BY affiliate_id ORDER BY year, month)
)
SELECT affiliate_id, year, month, previous_year, previous_month,
       CAST(year * 12 + month - (previous_year * 12 + previous_month) AS INTEGER) AS months_since_previous
FROM l WHERE previous_year IS NOT NULL AND year * 12 + month - (previous_year * 12 + previous_month) > 1
