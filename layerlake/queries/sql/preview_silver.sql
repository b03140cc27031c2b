-- The ten most recently edited current assets.
WITH assets AS (
    SELECT * FROM bronze_assets
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), dated_ms AS (
    SELECT * EXCLUDE (
            updated_date),
        nullif(regexp_extract(
            COLUMNS([
                'updated_date']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM assets
), dated AS (
    SELECT * REPLACE (
        CASE WHEN trunc(updated_date::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(updated_date::DOUBLE / 1000)) END AS updated_date)
    FROM dated_ms
)
SELECT
    (row_number() OVER (ORDER BY updated_date DESC NULLS LAST, objectid::INTEGER))::INTEGER
        AS row_no,
    objectid::INTEGER AS objectid, left(status, 20) AS status, left(category, 30) AS category,
    timezone('America/New_York', updated_date) AS editdate, left(updated_user, 50) AS editor
FROM dated
ORDER BY row_no
LIMIT 10
