-- The current inspections as stored, under their silver names.
SELECT * EXCLUDE (shape)
    RENAME (size_ AS size, last_updated_date AS last_editdate, created_user AS creator)
FROM bronze_inspections
QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
    AND row_number() OVER (
        PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
