-- Drop/catalog pairs whose vertical texts differ, per offer and vertical pair.
SELECT d.offer_id, d.vertical AS drop_vertical, c.vertical AS offer_vertical,
       CAST(count(*) AS BIGINT) AS drops,
       CAST(coalesce(sum(CAST(d.revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue
FROM drop_results d
JOIN offer_catalog c ON d.offer_id = c.offer_id
WHERE d.vertical IS NOT NULL AND c.vertical IS NOT NULL AND c.status IS DISTINCT FROM 'Canceled'
  AND d.vertical <> c.vertical
GROUP BY d.offer_id, d.vertical, c.vertical
