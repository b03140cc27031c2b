-- The newest extract, one row per object, written with two plain windows.
WITH assets AS (
    SELECT * FROM bronze_assets
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
)
SELECT objectid, globalid, status, category, park_code, size_, updated_date, geomwkt,
    ingest_file, ingest_ts
FROM assets
