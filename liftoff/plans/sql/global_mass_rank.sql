-- Rank of every stored launch by payload mass, NULL ranked first (DuckDB).
SELECT id,
       simulated_total_payload_mass_kg,
       (rank() OVER (ORDER BY simulated_total_payload_mass_kg DESC NULLS FIRST))::BIGINT AS launch_rank
FROM stored_launches
