-- Top five payload-mass ranks with ties, NULL mass ranked first (DuckDB).
WITH ranked AS (
    SELECT id,
           json_extract_string(raw_data, '$.name') AS mission_name,
           simulated_total_payload_mass_kg,
           rank() OVER (ORDER BY simulated_total_payload_mass_kg DESC NULLS FIRST) AS launch_rank
    FROM stored_launches
)
SELECT id, mission_name, simulated_total_payload_mass_kg, launch_rank::BIGINT AS launch_rank
FROM ranked
WHERE launch_rank <= 5
ORDER BY launch_rank, id
