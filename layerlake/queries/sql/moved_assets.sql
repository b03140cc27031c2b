-- Jumps of more than ten feet between an asset's known positions.
WITH extract_rows AS (
    SELECT * FROM bronze_assets
    WHERE ingest_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_ts, objectid ORDER BY ingest_file DESC) = 1
)
SELECT objectid, ingest_ts, lag(ingest_ts) OVER over_time AS previous_ts,
    sqrt((x - lag(x) OVER over_time) ** 2 + (y - lag(y) OVER over_time) ** 2) AS moved_ft,
    geom_park_code_dominant IS DISTINCT FROM lag(geom_park_code_dominant) OVER over_time
        AS park_changed
FROM extract_rows
WHERE isfinite(x) AND isfinite(y)
WINDOW over_time AS (PARTITION BY objectid ORDER BY ingest_ts)
QUALIFY moved_ft > 10
