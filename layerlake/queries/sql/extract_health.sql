-- Each extract's size, and its objects against those of the extract before.
WITH history AS (
    SELECT 'ParkAssets' AS layer, objectid, ingest_file, ingest_ts FROM bronze_assets
    UNION ALL
    SELECT 'Inspections', objectid, ingest_file, ingest_ts FROM bronze_inspections
), extracts AS (
    SELECT layer, ingest_ts, count(*) AS row_count, count(DISTINCT ingest_file) AS files,
        list(DISTINCT objectid) AS ids,
        lag(ids) OVER (PARTITION BY layer ORDER BY ingest_ts) AS old_ids
    FROM history
    WHERE ingest_ts IS NOT NULL
    GROUP BY layer, ingest_ts
)
SELECT layer, ingest_ts, row_count, files, len(ids) AS objects,
    list_unique(ids || old_ids) - len(old_ids) AS gained,
    list_unique(ids || old_ids) - len(ids) AS lost,
    coalesce(5 * len(ids) < 4 * len(old_ids), false) AS suspect
FROM extracts
