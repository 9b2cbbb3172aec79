-- Hand-typed creative ids with the longest known creative id they contain.
WITH known AS (
  SELECT DISTINCT creative_id FROM drop_results WHERE creative_id <> ''
), used AS (
  SELECT 'schedule' AS source, creative_id AS id_text, count(*) AS uses FROM drop_schedule WHERE creative_id IS NOT NULL GROUP BY creative_id
  UNION ALL
  SELECT 'content', CAST(content_id AS VARCHAR), count(*) FROM content_library WHERE content_id IS NOT NULL GROUP BY content_id
), ranked AS (
  SELECT source, id_text, uses, creative_id,
         count(creative_id) OVER (PARTITION BY source, id_text) AS matches,
         row_number() OVER (PARTITION BY source, id_text ORDER BY length(creative_id) DESC NULLS LAST, strpos(id_text, creative_id)) AS place
  FROM used LEFT JOIN known ON contains(id_text, creative_id)
)
SELECT source, id_text, CAST(uses AS BIGINT) AS uses, creative_id, CAST(matches AS BIGINT) AS matches,
       coalesce(creative_id = id_text, false) AS exact_match
FROM ranked WHERE place = 1
