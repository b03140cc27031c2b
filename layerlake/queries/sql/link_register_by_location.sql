-- For each unlinked register asset, the free map objects of its kind within fifty feet.
WITH records AS (
    SELECT * FROM asset_register
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY lastsaved DESC, input_file DESC) = 1
), assets AS (
    SELECT * FROM bronze_assets
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), eam AS (
    SELECT *, try_cast(regexp_extract(gisobjid, '^(\d{1,18})(\.0+)?$', 1) AS BIGINT) AS link
    FROM records
), gis AS (
    SELECT *, try_cast(regexp_extract(gisobjid, '^(\d{1,18})(\.0+)?$', 1) AS BIGINT) AS link
    FROM assets
), pairs AS (
    SELECT code, objectid, sqrt((x - xcoordinate) ** 2 + (y - ycoordinate) ** 2) AS distance_ft
    FROM eam
    JOIN (SELECT * FROM gis ANTI JOIN eam USING (link)) AS free
        ON lower(trim(free.category)) = lower(trim(eam.category))
    WHERE eam.link IS NULL AND distance_ft <= 50
)
SELECT code, (count(objectid) OVER (PARTITION BY code))::INTEGER AS candidates,
    objectid, distance_ft
FROM eam LEFT JOIN pairs USING (code)
WHERE obtype = 'A' AND link IS NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY distance_ft, objectid::BIGINT) = 1
