-- The last extract at or before each report date.
WITH extract_rows AS (
    SELECT * FROM bronze_assets
    WHERE ingest_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_ts, objectid ORDER BY ingest_file DESC) = 1
), chosen AS (
    SELECT as_of, (SELECT max(ingest_ts) FROM bronze_assets WHERE ingest_ts <= as_of) AS ingest_ts
    FROM (VALUES ('2024-01-01T00:00:00Z'), ('2024-04-01T00:00:00Z'),
                 ('2024-08-01T00:00:00Z'), ('2024-12-01T00:00:00Z')) AS dates(as_of)
)
SELECT as_of, objectid, status, category, park_code, size_, geomwkt, ingest_ts, ingest_file
FROM chosen JOIN extract_rows USING (ingest_ts)
