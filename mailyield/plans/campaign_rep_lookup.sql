-- Scheduled drops with the rep of every active catalog row named by the campaign id prefix.
WITH k AS (
  SELECT drop_date, dataset, campaign_id, offer_id, split_part(campaign_id, '-', 1) AS campaign_offer_id
  FROM drop_schedule
),
reps AS (
  SELECT CAST(offer_id AS VARCHAR) AS key, rep FROM offer_catalog
  WHERE offer_id IS NOT NULL AND status IS DISTINCT FROM 'Canceled'
)
SELECT k.drop_date, k.dataset, k.campaign_id, k.offer_id, k.campaign_offer_id, r.rep,
       k.campaign_offer_id = CAST(k.offer_id AS VARCHAR) AS prefix_matches_offer
FROM k LEFT JOIN reps r ON k.campaign_offer_id = r.key
