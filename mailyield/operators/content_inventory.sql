-- Item count per exact offer list, once per all-ASCII-digit token of the list.
WITH lists AS (SELECT offer_ids, count(*) AS n FROM content_library WHERE offer_ids IS NOT NULL GROUP BY offer_ids),
tokens AS (SELECT unnest(string_split(trim(replace(offer_ids, '.', ','), ','), ',')) AS token, n FROM lists)
SELECT CAST(token AS BIGINT) AS offer_id, CAST(n AS BIGINT) AS content_inventory
FROM tokens WHERE regexp_full_match(token, '[0-9]+')
