-- Percent changes of carried-forward rolling values, band scores and labels per scored month.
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
),
t AS (
  SELECT *,
         avg(revenue) OVER w AS rolling_revenue,
         avg(CAST(delivered AS DOUBLE)) OVER w AS rolling_delivered,
         avg(CAST(clicks AS DOUBLE)) OVER w AS rolling_clicks,
         avg(CAST(opens AS DOUBLE)) OVER w AS rolling_opens,
         row_number() OVER (PARTITION BY affiliate_id ORDER BY year, month) AS rn
  FROM m
  WINDOW w AS (PARTITION BY affiliate_id ORDER BY year, month ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT *,
         CASE WHEN rolling_delivered <> 0 THEN rolling_revenue / rolling_delivered
              WHEN rolling_revenue > 0 THEN CAST('inf' AS DOUBLE)
              WHEN rolling_revenue < 0 THEN CAST('-inf' AS DOUBLE) END * 1000 AS rolling_ecpm,
         CASE WHEN rolling_opens <> 0 THEN rolling_clicks / rolling_opens
              WHEN rolling_clicks > 0 THEN CAST('inf' AS DOUBLE)
              WHEN rolling_clicks < 0 THEN CAST('-inf' AS DOUBLE) END * 100 AS rolling_ctr
  FROM t
),
s AS (
  SELECT *,
         last_value(rolling_revenue IGNORE NULLS) OVER u AS v_rev,
         last_value(rolling_ecpm IGNORE NULLS) OVER u AS v_ecpm,
         last_value(rolling_delivered IGNORE NULLS) OVER u AS v_del
  FROM r WHERE rn > 1
  WINDOW u AS (PARTITION BY affiliate_id ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
p AS (
  SELECT *,
         lag(v_rev) OVER q AS p_rev, lag(v_ecpm) OVER q AS p_ecpm, lag(v_del) OVER q AS p_del
  FROM s WINDOW q AS (PARTITION BY affiliate_id ORDER BY year, month)
),
c AS (
  SELECT *,
         (CASE WHEN p_rev <> 0 THEN CASE WHEN isnan(v_rev / p_rev) THEN NULL ELSE v_rev / p_rev END
               WHEN p_rev = 0 AND v_rev > 0 THEN CAST('inf' AS DOUBLE)
               WHEN p_rev = 0 AND v_rev < 0 THEN CAST('-inf' AS DOUBLE) END - 1) * 100 AS revenue_pct_change,
         (CASE WHEN p_ecpm <> 0 THEN CASE WHEN isnan(v_ecpm / p_ecpm) THEN NULL ELSE v_ecpm / p_ecpm END
               WHEN p_ecpm = 0 AND v_ecpm > 0 THEN CAST('inf' AS DOUBLE)
               WHEN p_ecpm = 0 AND v_ecpm < 0 THEN CAST('-inf' AS DOUBLE) END - 1) * 100 AS ecpm_pct_change,
         (CASE WHEN p_del <> 0 THEN CASE WHEN isnan(v_del / p_del) THEN NULL ELSE v_del / p_del END
               WHEN p_del = 0 AND v_del > 0 THEN CAST('inf' AS DOUBLE)
               WHEN p_del = 0 AND v_del < 0 THEN CAST('-inf' AS DOUBLE) END - 1) * 100 AS delivered_pct_change
  FROM p
),
sc AS (
  SELECT *,
         CAST(CASE WHEN revenue_pct_change >= 10 THEN 0.75 WHEN revenue_pct_change >= 0 THEN 0.5
                   WHEN revenue_pct_change >= -5 THEN 0.0 WHEN revenue_pct_change >= -10 THEN -0.5
                   ELSE -0.75 END AS DOUBLE) AS revenue_score,
         CAST(CASE WHEN ecpm_pct_change >= 0 THEN 0.25 WHEN ecpm_pct_change >= -10 THEN 0.0
                   ELSE -0.25 END AS DOUBLE) AS ecpm_score,
         CAST(CASE WHEN delivered_pct_change >= 0 THEN 0.25 WHEN delivered_pct_change >= -10 THEN 0.0
                   ELSE -0.25 END AS DOUBLE) AS delivered_score
  FROM c
)
SELECT affiliate_id, year, month, revenue, delivered, clicks, opens,
       rolling_revenue, rolling_delivered, rolling_clicks, rolling_opens, rolling_ecpm, rolling_ctr,
       revenue_pct_change, ecpm_pct_change, delivered_pct_change, revenue_score, ecpm_score, delivered_score,
       revenue_score + ecpm_score + delivered_score AS severity_total,
       CASE WHEN revenue_score + ecpm_score + delivered_score >= 0.75 THEN 'High Performing'
            WHEN revenue_score + ecpm_score + delivered_score >= 0.5 THEN 'Average Performing'
            WHEN revenue_score + ecpm_score + delivered_score >= 0.25 THEN 'Stable Performing'
            ELSE 'Low Performing' END AS feedback
FROM sc
