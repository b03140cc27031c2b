-- The status changes that the stream must end with.
WITH extract_rows AS (
    SELECT * FROM bronze_assets
    WHERE ingest_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_ts, objectid ORDER BY ingest_file DESC) = 1
)
SELECT objectid, ingest_ts, lag(ingest_ts) OVER over_time AS previous_ts,
    lag(lower(trim(status))) OVER over_time AS old_status, lower(trim(status)) AS new_status
FROM extract_rows
WINDOW over_time AS (PARTITION BY objectid ORDER BY ingest_ts)
QUALIFY previous_ts IS NOT NULL AND old_status IS DISTINCT FROM new_status
