-- Each current inspection with its asset's last row from before the visit.
WITH inspections AS (
    SELECT * FROM bronze_inspections
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), visits_ms AS (
    SELECT * EXCLUDE (
            inspected_date),
        nullif(regexp_extract(
            COLUMNS([
                'inspected_date']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM inspections
), visits AS (
    SELECT * REPLACE (
        CASE WHEN trunc(inspected_date::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(inspected_date::DOUBLE / 1000)) END AS inspected_date)
    FROM visits_ms
)
SELECT visits.objectid AS inspection_id, inspected_date AS inspected_at,
    asset.objectid AS asset_objectid, asset.ingest_ts AS asset_ts,
    asset.status AS asset_status, asset.size_ AS asset_size
FROM visits
LEFT JOIN bronze_assets AS asset
    ON nullif(upper(trim(translate(asset.globalid, '{}', ''))), '')
        = nullif(upper(trim(translate(asset_guid, '{}', ''))), '')
    AND asset.ingest_ts::TIMESTAMPTZ <= inspected_date
QUALIFY row_number() OVER (
    PARTITION BY visits.objectid
    ORDER BY asset.ingest_ts DESC, asset.ingest_file DESC, asset.objectid::BIGINT DESC) = 1
