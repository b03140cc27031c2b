-- Statistics of every attribute in every extract.
WITH extract_rows AS (
    SELECT * FROM bronze_assets
    WHERE ingest_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_ts, objectid ORDER BY ingest_file DESC) = 1
), cells AS (
    SELECT ingest_ts, id, ingest_file, column_name, value
    FROM (SELECT *, objectid AS id FROM extract_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        objectid, status, class, category, subcategory, park_name, park_code, location_name,
        location_code, trail_name, gisobjid, material, size_, mgmt_area, mgmt_region, withdraw,
        globalid, description, owner, manager, ada_compliant, ada_accessible, historic,
        cluster_id, commiss, created_date, updated_date, created_user, updated_user, parent,
        latest_qaqc, asset))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY ingest_ts, column_name, value) AS occurrences
    FROM cells
)
SELECT ingest_ts, column_name,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (trim(value) = '') AS blank_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS longest,
    first(value ORDER BY occurrences DESC, value) AS top_value,
    max(occurrences) AS top_count
FROM counted
GROUP BY ALL
