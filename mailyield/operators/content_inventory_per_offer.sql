-- Items and list rows naming each offer.
WITH lists AS (SELECT offer_ids, count(*) AS n FROM content_library WHERE offer_ids IS NOT NULL GROUP BY offer_ids),
tokens AS (SELECT unnest(string_split(trim(replace(offer_ids, '.', ','), ','), ',')) AS token, n FROM lists),
inv AS (SELECT CAST(token AS BIGINT) AS offer_id, n FROM tokens WHERE regexp_full_match(token, '[0-9]+'))
SELECT offer_id, CAST(sum(n) AS BIGINT) AS items, CAST(count(*) AS BIGINT) AS lists FROM inv GROUP BY offer_id
