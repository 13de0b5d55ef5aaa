-- Launch site of each stored launch as compact JSON and as text (DuckDB).
SELECT id,
       json_extract(raw_data, '$.launchpad')::VARCHAR AS site_json,
       json_extract_string(raw_data, '$.launchpad') AS site_text
FROM stored_launches
