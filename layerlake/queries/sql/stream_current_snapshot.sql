-- The typed current inspections that the stream must end with.
WITH inspections AS (
    SELECT * FROM bronze_inspections
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), numbers AS (
    SELECT * EXCLUDE (
            defect_count, repair_cost),
        nullif(regexp_extract(
            COLUMNS([
                'defect_count', 'repair_cost']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM inspections
), dated_ms AS (
    SELECT * EXCLUDE (
            inspected_date),
        nullif(regexp_extract(
            COLUMNS([
                'inspected_date']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM numbers
), dated AS (
    SELECT * REPLACE (
        CASE WHEN trunc(inspected_date::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(inspected_date::DOUBLE / 1000)) END AS inspected_date)
    FROM dated_ms
)
SELECT objectid::INTEGER AS objectid, left(rating, 8) AS rating,
    try_cast(trunc(defect_count::DOUBLE) AS INTEGER) AS defect_count,
    try_cast(repair_cost AS DECIMAL(38, 8)) AS repair_cost,
    timezone('America/New_York', inspected_date) AS inspected_date,
    ingest_ts, ingest_file
FROM dated
