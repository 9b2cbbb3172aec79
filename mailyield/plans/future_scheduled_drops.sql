-- Drops dated after 2026-07-01 (their midnight is at or after 09:00 that day) with primary owners.
WITH owners AS (
  SELECT split_part(revenue_pub_id, '.', 1) || '_' || source_code AS dataset, analyst, emailer, publisher
  FROM data_sources WHERE status = 'PRIMARY' AND revenue_pub_id IS NOT NULL AND source_code IS NOT NULL
)
SELECT s.drop_date, s.dataset, s.drop_slot, s.send_strategy, s.campaign_id, s.offer_id, s.creative_id,
       s.content_type, o.analyst, o.emailer, o.publisher
FROM drop_schedule s JOIN owners o ON s.dataset = o.dataset
WHERE CAST(s.drop_date AS TIMESTAMP) >= TIMESTAMP '2026-07-01 09:00:00'
