-- Primary data sources with their untrimmed dataset key and owners.
SELECT CASE WHEN revenue_pub_id IS NULL OR source_code IS NULL THEN NULL
            ELSE split_part(revenue_pub_id, '.', 1) || '_' || source_code END AS dataset,
       analyst, emailer, publisher
FROM data_sources WHERE status = 'PRIMARY'
