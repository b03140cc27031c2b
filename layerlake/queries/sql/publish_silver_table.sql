-- The typed current inspections.
WITH inspections AS (
    SELECT * FROM bronze_inspections
    QUALIFY rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) = 1
        AND row_number() OVER (
            PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC) = 1
), numbers AS (
    SELECT * EXCLUDE (
            defect_count, minutes_spent, tag_serial, repair_cost, size_, tilt),
        nullif(regexp_extract(
            COLUMNS([
                'defect_count', 'minutes_spent', 'tag_serial', 'repair_cost', 'size_', 'tilt']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM inspections
), dated_ms AS (
    SELECT * EXCLUDE (
            inspected_date, last_updated_date),
        nullif(regexp_extract(
            COLUMNS([
                'inspected_date', 'last_updated_date']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM numbers
), dated AS (
    SELECT * REPLACE (
        CASE WHEN trunc(inspected_date::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(inspected_date::DOUBLE / 1000)) END AS inspected_date,
        CASE WHEN trunc(last_updated_date::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(last_updated_date::DOUBLE / 1000)) END AS last_updated_date)
    FROM dated_ms
)
SELECT objectid::INTEGER AS objectid,
    rpad(globalid, 36, ' ') AS globalid, rpad(asset_guid, 36, ' ') AS asset_guid,
    left(park_code, 10) AS park_code, left(rating, 8) AS rating,
    try_cast(trunc(defect_count::DOUBLE) AS INTEGER) AS defect_count,
    try_cast(trunc(minutes_spent::DOUBLE) AS INTEGER) AS minutes_spent,
    try_cast(trunc(tag_serial::DOUBLE) AS BIGINT) AS tag_serial,
    try_cast(repair_cost AS DECIMAL(38, 8)) AS repair_cost,
    try_cast(size_ AS DECIMAL(12, 6)) AS size,
    try_cast(tilt AS DECIMAL(12, 6)) AS tilt,
    timezone('America/New_York', inspected_date) AS inspected_date,
    timezone('America/New_York', last_updated_date) AS last_editdate,
    left(created_user, 50) AS creator, notes,
    unhex(rpad(hex(encode(signature)), 60, '0')) AS signature,
    ingest_ts, ingest_file
FROM dated
