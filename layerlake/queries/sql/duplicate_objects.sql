-- Objects with several rows in one extract, and the attributes that differ.
WITH cells AS (
    SELECT ingest_ts, id, ingest_file, column_name, value
    FROM (SELECT *, objectid AS id FROM bronze_assets WHERE ingest_ts IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        objectid, status, class, category, subcategory, park_name, park_code, location_name,
        location_code, trail_name, gisobjid, material, size_, mgmt_area, mgmt_region, withdraw,
        globalid, description, owner, manager, ada_compliant, ada_accessible, historic,
        cluster_id, commiss, created_date, updated_date, created_user, updated_user, parent,
        latest_qaqc, asset))
), compared AS (
    SELECT ingest_ts, id AS objectid, column_name, count(*)::INTEGER AS copies,
        count(DISTINCT ingest_file)::INTEGER AS files, max(ingest_file) AS kept_file,
        count(DISTINCT [value]) > 1 AS differs
    FROM cells
    GROUP BY ALL
)
SELECT ingest_ts, objectid, copies, files, kept_file,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (differs), '') AS differing
FROM compared
WHERE copies > 1
GROUP BY ALL
