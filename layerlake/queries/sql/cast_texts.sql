-- Text attributes of inspections at their silver widths.
SELECT objectid, ingest_file,
    left(park_code, 10) AS park_code, left(rating, 8) AS rating, left(created_user, 50) AS creator,
    notes,
    rpad(globalid, 36, ' ') AS globalid,
    rpad(asset_guid, 36, ' ') AS asset_guid,
    rpad(translate(bronze_inspections.asset_guid, '{}', ''), 36, ' ') AS asset_guid_bare,
    unhex(rpad(hex(encode(signature)), 60, '0')) AS signature
FROM bronze_inspections
