-- Each code's last saved record, and when the code was first loaded.
SELECT code, lastsaved, updatecount, status, parent, gisobjid, asset_value, input_file,
    min(last_update_ts) OVER (PARTITION BY code) AS first_loaded
FROM asset_register
QUALIFY row_number() OVER (PARTITION BY code ORDER BY lastsaved DESC, input_file DESC) = 1
