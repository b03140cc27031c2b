-- Totals over each record's family, from the set of all ancestors of every record.
WITH RECURSIVE records AS (
    SELECT * FROM asset_register
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY lastsaved DESC, input_file DESC) = 1
), ancestors AS (
    SELECT code, code AS ancestor FROM records
    UNION
    SELECT ancestors.code, above.code
    FROM ancestors
    JOIN records AS here ON here.code = ancestor
    JOIN records AS above ON above.code = here.parent
)
SELECT ancestor AS code, count(*) - 1 AS descendants,
    coalesce(sum(asset_value), 0)::DECIMAL(24, 2) AS total_value,
    count(*) FILTER (asset_value IS NULL) AS unvalued
FROM ancestors JOIN records USING (code)
GROUP BY ancestor
