-- Version numbers per object and the age rank of each row's extract.
SELECT objectid,
    (row_number() OVER (
        PARTITION BY objectid ORDER BY ingest_ts DESC NULLS LAST, ingest_file DESC))::INTEGER
        AS row_num,
    rank() OVER (ORDER BY ingest_ts DESC NULLS LAST) AS ingest_num,
    row_num = 1 AND ingest_num = 1 AS is_current,
    ingest_ts, ingest_file
FROM bronze_assets
