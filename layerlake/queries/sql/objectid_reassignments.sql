-- Pairs of object id and GUID of which either occurs in another pair.
WITH pairs AS (
    SELECT objectid, nullif(upper(trim(translate(globalid, '{}', ''))), '') AS guid,
        min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts,
        count(DISTINCT ingest_ts)::INTEGER AS extracts
    FROM bronze_assets
    WHERE ingest_ts IS NOT NULL AND guid IS NOT NULL
    GROUP BY ALL
)
SELECT objectid, guid,
    count(*) OVER (PARTITION BY guid) > 1 AS renumbered,
    count(*) OVER (PARTITION BY objectid) > 1 AS reused,
    first_ts, last_ts, extracts
FROM pairs
QUALIFY renumbered OR reused
