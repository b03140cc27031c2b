-- Each current asset with its last inspection.
WITH assets AS (
    SELECT * FROM bronze_assets
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), inspections AS (
    SELECT * FROM bronze_inspections
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), dated_ms AS (
    SELECT * EXCLUDE (
            inspected_date),
        nullif(regexp_extract(
            COLUMNS([
                'inspected_date']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM inspections
), dated AS (
    SELECT * REPLACE (
        CASE WHEN trunc(inspected_date::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(inspected_date::DOUBLE / 1000)) END AS inspected_date)
    FROM dated_ms
), last_visits AS (
    SELECT *, count(*) OVER (PARTITION BY guid) AS visits
    FROM (SELECT *, nullif(upper(trim(translate(asset_guid, '{}', ''))), '') AS guid FROM dated)
    WHERE inspected_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY guid ORDER BY inspected_date DESC, objectid::BIGINT DESC) = 1
)
SELECT assets.objectid, coalesce(visits, 0)::INTEGER AS inspections,
    last_visits.objectid AS last_inspection_id, inspected_date AS last_inspected_at,
    rating AS last_rating,
    coalesce(inspected_date < TIMESTAMPTZ '2024-01-01 00:00:00+00', true) AS overdue
FROM assets
LEFT JOIN last_visits ON guid = nullif(upper(trim(translate(assets.globalid, '{}', ''))), '')
