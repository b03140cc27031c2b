-- Current assets by region, area and park, with subtotals.
WITH assets AS (
    SELECT * FROM bronze_assets
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), numbers AS (
    SELECT * EXCLUDE (
            size_),
        nullif(regexp_extract(
            COLUMNS([
                'size_']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM assets
), cleaned AS (
    SELECT * REPLACE (nullif(upper(trim(park_code)), '') AS park_code) FROM numbers
)
SELECT (3 - bit_count(grouping(mgmt_region, mgmt_area, park_code)))::INTEGER AS depth,
    mgmt_region, mgmt_area, park_code,
    count(*) AS assets,
    count(*) FILTER (lower(trim(status)) = 'active') AS active,
    count(*) FILTER (lower(trim(ada_compliant)) = 'yes') AS ada_compliant,
    sum(try_cast(size_ AS DECIMAL(38, 8))) AS total_size
FROM cleaned
GROUP BY ROLLUP (mgmt_region, mgmt_area, park_code)
