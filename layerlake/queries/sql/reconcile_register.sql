-- Every link with the number of rows on each side, and how the sides compare.
WITH records AS (
    SELECT * FROM asset_register
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY lastsaved DESC, input_file DESC) = 1
), assets AS (
    SELECT * FROM bronze_assets
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), eam AS (
    SELECT try_cast(regexp_extract(gisobjid, '^(\d{1,18})(\.0+)?$', 1) AS BIGINT) AS link,
        count(*) AS n, min(lower(trim(COLUMNS(['category', 'status', 'subcategory']))))
    FROM records WHERE link IS NOT NULL GROUP BY link
), gis AS (
    SELECT try_cast(regexp_extract(gisobjid, '^(\d{1,18})(\.0+)?$', 1) AS BIGINT) AS link,
        count(*) AS n, min(lower(trim(COLUMNS(['category', 'status', 'subcategory']))))
    FROM assets WHERE link IS NOT NULL GROUP BY link
), links AS (
    SELECT link AS gisobjid,
        coalesce(eam.n, 0)::INTEGER AS register_rows, coalesce(gis.n, 0)::INTEGER AS map_rows,
        concat_ws(',',
            CASE WHEN eam.category IS DISTINCT FROM gis.category THEN 'category' END,
            CASE WHEN eam.status IS DISTINCT FROM gis.status THEN 'status' END,
            CASE WHEN eam.subcategory IS DISTINCT FROM gis.subcategory THEN 'subcategory' END)
            AS names
    FROM eam FULL JOIN gis USING (link)
)
SELECT gisobjid, register_rows, map_rows,
    CASE WHEN register_rows = 0 THEN 'map_only'
         WHEN map_rows = 0 THEN 'register_only'
         WHEN register_rows > 1 OR map_rows > 1 THEN 'ambiguous'
         WHEN names != '' THEN 'differs' ELSE 'agrees' END AS verdict,
    CASE WHEN verdict = 'differs' THEN names END AS differing
FROM links
