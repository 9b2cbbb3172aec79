-- Per (offer, creative) over the trailing 14 days: DKIM and production eCPM and delivered CTR.
WITH anchor AS (SELECT max(send_date) AS a FROM drop_results),
w AS (
  SELECT d.*, coalesce(lower(d.message) LIKE '%dkim%', false) AS dk
  FROM drop_results d, anchor WHERE d.send_date >= anchor.a - 14 AND d.offer_id IS NOT NULL AND d.creative_id IS NOT NULL
),
s AS (
  SELECT offer_id, creative_id,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (WHERE dk), 0) AS DOUBLE) AS d_rev,
         coalesce(sum(delivered) FILTER (WHERE dk), 0) AS d_del,
         coalesce(sum(clicks) FILTER (WHERE dk), 0) AS d_clk,
         count(*) FILTER (WHERE dk) AS d_n,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (WHERE NOT dk), 0) AS DOUBLE) AS p_rev,
         coalesce(sum(delivered) FILTER (WHERE NOT dk), 0) AS p_del,
         coalesce(sum(clicks) FILTER (WHERE NOT dk), 0) AS p_clk,
         count(*) FILTER (WHERE NOT dk) AS p_n
  FROM w GROUP BY offer_id, creative_id
)
SELECT offer_id, creative_id,
       CASE WHEN d_n = 0 THEN NULL WHEN d_del <> 0 THEN d_rev * 1000 / d_del
            WHEN d_rev > 0 THEN CAST('inf' AS DOUBLE) WHEN d_rev < 0 THEN CAST('-inf' AS DOUBLE) END AS dkim_ecpm,
       CASE WHEN d_n = 0 THEN NULL WHEN d_del <> 0 THEN CAST(d_clk AS DOUBLE) / d_del * 100
            WHEN d_clk > 0 THEN CAST('inf' AS DOUBLE) WHEN d_clk < 0 THEN CAST('-inf' AS DOUBLE) END AS dkim_ctr,
       CASE WHEN p_n = 0 THEN NULL WHEN p_del <> 0 THEN p_rev * 1000 / p_del
            WHEN p_rev > 0 THEN CAST('inf' AS DOUBLE) WHEN p_rev < 0 THEN CAST('-inf' AS DOUBLE) END AS non_dkim_ecpm,
       CASE WHEN p_n = 0 THEN NULL WHEN p_del <> 0 THEN CAST(p_clk AS DOUBLE) / p_del * 100
            WHEN p_clk > 0 THEN CAST('inf' AS DOUBLE) WHEN p_clk < 0 THEN CAST('-inf' AS DOUBLE) END AS non_dkim_ctr,
       CAST(d_n AS BIGINT) AS dkim_drops, CAST(p_n AS BIGINT) AS non_dkim_drops
FROM s
