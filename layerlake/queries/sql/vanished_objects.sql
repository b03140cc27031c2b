-- Assets whose last extract is not the newest.
WITH extract_rows AS (
    SELECT * FROM bronze_assets
    WHERE ingest_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_ts, objectid ORDER BY ingest_file DESC) = 1
), last_rows AS (
    SELECT *, min(ingest_ts) OVER object AS first_ts, (count(*) OVER object)::INTEGER AS extracts
    FROM extract_rows
    WINDOW object AS (PARTITION BY objectid)
    QUALIFY ingest_ts = max(ingest_ts) OVER object
)
SELECT objectid, first_ts, ingest_ts AS last_ts,
    (SELECT min(ingest_ts) FROM bronze_assets WHERE ingest_ts > last_rows.ingest_ts)
        AS missing_since,
    extracts, status, category, park_code, gisobjid
FROM last_rows
WHERE ingest_ts < (SELECT max(ingest_ts) FROM bronze_assets)
