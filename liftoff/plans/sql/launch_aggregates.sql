-- One-row launch summary over the stored table (DuckDB).
WITH parsed AS (
    SELECT simulated_total_payload_mass_kg AS mass,
           simulated_delay_minutes AS delay,
           lower(regexp_replace(json_extract_string(raw_data, '$.success'), '^\s+|\s+$', '', 'g')) AS s
    FROM stored_launches
)
SELECT count(*)::BIGINT AS total_launches,
       count(*) FILTER (WHERE s IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1'))::BIGINT AS total_successful_launches,
       avg(mass)::DOUBLE AS average_payload_mass,
       avg(delay)::DOUBLE AS average_launch_delay_minutes
FROM parsed
