-- Current register records and typed current assets, fully joined on their link.
WITH records AS (
    SELECT * FROM asset_register
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY lastsaved DESC, input_file DESC) = 1
), assets AS (
    SELECT * FROM bronze_assets
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), numbers AS (
    SELECT * EXCLUDE (
            gisobjid),
        nullif(regexp_extract(
            COLUMNS([
                'gisobjid']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM assets
), gis_ms AS (
    SELECT * EXCLUDE (
            commiss, withdraw),
        nullif(regexp_extract(
            COLUMNS([
                'commiss', 'withdraw']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM numbers
), gis AS (
    SELECT * REPLACE (
        CASE WHEN trunc(commiss::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(commiss::DOUBLE / 1000)) END AS commiss,
        CASE WHEN trunc(withdraw::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(withdraw::DOUBLE / 1000)) END AS withdraw)
    FROM gis_ms
)
SELECT
    eam.code AS eam_code,
    eam.gisobjid AS eam_gisobjid,
    eam.descr AS eam_descr,
    eam.category AS eam_category,
    eam.location_name AS eam_location_name,
    eam.owner AS eam_owner,
    eam.parent AS eam_parent,
    eam.status AS eam_status,
    eam.subcategory AS eam_subcategory,
    eam.commiss AS eam_commiss,
    eam.withdraw AS eam_withdraw,
    eam.asset_value AS eam_asset_value,
    gis.objectid::INTEGER AS gis_objectid,
    try_cast(trunc(gis.gisobjid::DOUBLE) AS INTEGER) AS gis_gisobjid,
    left(gis.category, 30) AS gis_category,
    left(gis.location_name, 100) AS gis_location_name,
    left(gis.owner, 50) AS gis_owner,
    left(gis.parent, 30) AS gis_parent,
    left(gis.status, 20) AS gis_status,
    left(gis.subcategory, 30) AS gis_subcategory,
    timezone('America/New_York', gis.commiss) AS gis_commiss,
    timezone('America/New_York', gis.withdraw) AS gis_withdraw,
    gis.geomwkt AS gis_geomwkt
FROM records AS eam
FULL JOIN gis
    ON try_cast(regexp_extract(eam.gisobjid, '^\d+$') AS INTEGER)
        = try_cast(trunc(gis.gisobjid::DOUBLE) AS INTEGER)
