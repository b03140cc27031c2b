-- Numeric inspection attributes in their silver types.
WITH numbers AS (
    SELECT * EXCLUDE (
            defect_count, minutes_spent, tag_serial, repair_cost, size_, tilt),
        nullif(regexp_extract(
            COLUMNS([
                'defect_count', 'minutes_spent', 'tag_serial', 'repair_cost', 'size_', 'tilt']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM bronze_inspections
)
SELECT objectid::INTEGER AS objectid, ingest_file,
    try_cast(trunc(defect_count::DOUBLE) AS INTEGER) AS defect_count,
    try_cast(trunc(minutes_spent::DOUBLE) AS INTEGER) AS minutes_spent,
    try_cast(trunc(tag_serial::DOUBLE) AS BIGINT) AS tag_serial,
    try_cast(trunc(try_cast(numbers.tag_serial AS DECIMAL(38, 18))) AS BIGINT) AS tag_serial_exact,
    try_cast(repair_cost AS DECIMAL(38, 8)) AS repair_cost,
    try_cast(size_ AS DECIMAL(12, 6)) AS size,
    try_cast(tilt AS DECIMAL(12, 6)) AS tilt
FROM numbers
