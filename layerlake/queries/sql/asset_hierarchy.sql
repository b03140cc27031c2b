-- The end of each record's parent chain, from the set of all its ancestors.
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
), ends AS (
    SELECT code AS root_code, CASE WHEN parent IS NULL THEN 'rooted' ELSE 'orphan' END AS state
    FROM records
    WHERE parent IS NULL OR parent NOT IN (SELECT code FROM records)
)
SELECT code, coalesce(min(state), 'cycle') AS state, min(root_code) AS root_code,
    CASE WHEN count(root_code) > 0 THEN count(*) - 1 END::INTEGER AS depth
FROM ancestors LEFT JOIN ends ON root_code = ancestor
GROUP BY code
