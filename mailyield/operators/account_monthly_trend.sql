-- Monthly totals per account since 2022-01-01 with two-row rolling means.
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
