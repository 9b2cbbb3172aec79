-- What each content pitch earned over a year against its offers' usual yield.
WITH used AS (
  SELECT * FROM drop_results WHERE offer_id IS NOT NULL AND send_date >= (SELECT max(send_date) FROM drop_results) - 365
), usual AS (
  SELECT offer_id, CAST(sum(CAST(revenue AS DECIMAL(38, 2))) AS DOUBLE) * 1000 / nullif(sum(delivered), 0) AS rate FROM used GROUP BY offer_id
), pitches AS (
  SELECT DISTINCT substr(CAST(content_id AS VARCHAR), 1, 7) AS content_id, coalesce(pitch_type, pitch_resolution) AS content_pitch
  FROM content_library WHERE content_id IS NOT NULL
), sums AS (
  SELECT content_pitch, count(DISTINCT creative_id) AS creatives, count(*) AS drops,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue,
         CAST(coalesce(sum(delivered), 0) AS BIGINT) AS delivered,
         coalesce(sum(CASE WHEN delivered <> 0 THEN delivered * coalesce(rate, 0) / 1000 END), 0) AS expected_revenue
  FROM used JOIN usual USING (offer_id) JOIN pitches ON creative_id = content_id GROUP BY content_pitch
)
SELECT content_pitch, creatives, drops, revenue, delivered,
       CASE WHEN delivered <> 0 THEN revenue * 1000 / delivered WHEN revenue > 0 THEN 'inf'::DOUBLE WHEN revenue < 0 THEN '-inf'::DOUBLE END AS ecpm,
       expected_revenue,
       CASE WHEN expected_revenue <> 0 THEN revenue / expected_revenue WHEN revenue > 0 THEN 'inf'::DOUBLE WHEN revenue < 0 THEN '-inf'::DOUBLE END AS lift
FROM sums
