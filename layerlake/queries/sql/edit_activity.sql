-- Distinct edits per local day and editor.
WITH dated_ms AS (
    SELECT * EXCLUDE (
            updated_date),
        nullif(regexp_extract(
            COLUMNS([
                'updated_date']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
    FROM bronze_assets
), dated AS (
    SELECT * REPLACE (
        CASE WHEN trunc(updated_date::DOUBLE / 1000) BETWEEN -6847804800 AND 253402300799
             THEN to_timestamp(trunc(updated_date::DOUBLE / 1000)) END AS updated_date)
    FROM dated_ms
), edits AS (
    SELECT DISTINCT objectid, updated_date,
        coalesce(nullif(lower(trim(updated_user)), ''), 'unknown') AS editor
    FROM dated
    WHERE updated_date IS NOT NULL
)
SELECT timezone('America/New_York', updated_date)::DATE AS edit_day, editor,
    count(*) AS edits, count(DISTINCT objectid) AS objects
FROM edits
GROUP BY ALL
