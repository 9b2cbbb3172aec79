-- Tokens of offer lists that are not plain ASCII-digit offer ids.
WITH tokens AS (
  SELECT offer_ids, unnest(string_split(trim(replace(offer_ids, '.', ','), ','), ',')) AS token
  FROM content_library WHERE offer_ids IS NOT NULL
)
SELECT offer_ids, token, CAST(count(*) AS BIGINT) AS items
FROM tokens WHERE NOT regexp_full_match(token, '[0-9]+')
GROUP BY offer_ids, token
