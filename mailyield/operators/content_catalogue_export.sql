-- Catalogue rows with ids cut to seven characters and the combined pitch column.
SELECT substring(content_id, 1, 7) AS content_id, pitch_type, pitch_resolution, offer_ids,
       coalesce(pitch_type, pitch_resolution) AS content_pitch
FROM content_library
