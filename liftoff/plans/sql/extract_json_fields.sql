-- Typed report fields of each stored launch (DuckDB).
WITH t AS (
    SELECT id, raw_data,
           json_extract_string(raw_data, '$.date_utc') AS d,
           lower(regexp_replace(json_extract_string(raw_data, '$.success'), '^\s+|\s+$', '', 'g')) AS s,
           json_extract(raw_data, '$.payloads') AS p
    FROM stored_launches
)
SELECT id,
       json_extract_string(raw_data, '$.name') AS mission_name,
       try_cast(regexp_extract(d, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
                coalesce(nullif(regexp_extract(d, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)', 1), ''), '00:00:00')
                AS TIMESTAMP) AS launch_ts,
       year(try_cast(regexp_extract(json_extract_string(raw_data, '$.date_utc'), '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE))::INT AS launch_year,
       CASE WHEN s IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN true
            WHEN s IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN false END AS success,
       json_extract_string(raw_data, '$.launchpad') AS launch_site,
       CASE WHEN p IS NULL THEN 0 WHEN json_type(p) = 'ARRAY' THEN json_array_length(p) END::INT AS payload_count
FROM t
