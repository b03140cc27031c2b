-- Inserts, updates and deletes, from one slot per object and extract.
WITH extract_rows AS (
    SELECT * FROM bronze_assets
    WHERE ingest_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_ts, objectid ORDER BY ingest_file DESC) = 1
), states AS (
    SELECT ingest_ts, objectid, status, park_code, size_, geomwkt, to_json(struct_pack(
        ada_accessible, ada_compliant, asset, category, class, cluster_id, commiss,
        created_date, created_user, description, geomwkt, gisobjid, globalid, historic,
        latest_qaqc, location_code, location_name, manager, material, mgmt_area, mgmt_region,
        objectid, owner, parent, park_code, park_name, size_, status, subcategory, trail_name,
        updated_date, updated_user, withdraw)) AS state
    FROM extract_rows
), slots AS (
    SELECT objectid, unnest((SELECT list(DISTINCT ingest_ts) FROM states)) AS ingest_ts
    FROM (SELECT DISTINCT objectid FROM states)
), compared AS (
    SELECT *, lag(state) OVER over_time AS old_state, lag(status) OVER over_time AS old_status
    FROM slots LEFT JOIN states USING (objectid, ingest_ts)
    WINDOW over_time AS (PARTITION BY objectid ORDER BY ingest_ts)
), changes AS (
    SELECT *,
        CASE WHEN old_state IS NULL THEN 'insert' WHEN state IS NULL THEN 'delete' ELSE 'update' END
            AS change_type
    FROM compared
    WHERE state IS DISTINCT FROM old_state
)
SELECT ingest_ts, objectid, change_type,
    CASE WHEN change_type = 'update' THEN array_to_string(
        [name FOR name IN json_keys(state)
            IF (state ->> name) IS DISTINCT FROM (old_state ->> name)],
        ',') END AS changed_columns,
    old_status, status AS new_status
FROM changes
