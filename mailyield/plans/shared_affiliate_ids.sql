-- Normalised affiliate ids carried by two or more publishers.
WITH n AS (
  SELECT CASE WHEN affiliate_id LIKE '%.0' THEN left(affiliate_id, length(affiliate_id) - 2) ELSE affiliate_id END AS affiliate_id,
         publisher
  FROM drop_results WHERE affiliate_id IS NOT NULL AND publisher IS NOT NULL
)
SELECT affiliate_id,
       CAST(count(DISTINCT publisher) AS BIGINT) AS publishers,
       CAST(count(*) AS BIGINT) AS drops,
       CAST(count(DISTINCT publisher) FILTER (WHERE publisher IN (SELECT publisher FROM affiliate_overrides)) AS BIGINT)
         AS overridden_publishers
FROM n GROUP BY affiliate_id HAVING count(DISTINCT publisher) >= 2
