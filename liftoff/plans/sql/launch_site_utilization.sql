-- Launch count and mean mass per launch site, grouped by JSON value (DuckDB).
WITH parsed AS (
    SELECT json_extract(raw_data, '$.launchpad')::VARCHAR AS site_key,
           json_extract_string(raw_data, '$.launchpad') AS site_text,
           simulated_total_payload_mass_kg AS m
    FROM stored_launches
), grouped AS (
    SELECT site_key, site_text, count(*) AS n, sum(m) AS s, count(m) AS c
    FROM parsed GROUP BY site_key, site_text
)
SELECT site_text AS launch_site_id,
       n::BIGINT AS total_launches,
       CASE WHEN c > 0 THEN ((2 * s * 100000 + c) // (2 * c))::DOUBLE / 100000 END
           AS average_payload_mass_kg
FROM grouped
ORDER BY n DESC, site_text NULLS LAST
