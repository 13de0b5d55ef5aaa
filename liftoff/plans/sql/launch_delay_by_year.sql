-- Mean and longest delay in hours per launch year, exact half-up rounding (DuckDB).
WITH parsed AS (
    SELECT year(try_cast(regexp_extract(json_extract_string(raw_data, '$.date_utc'), '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS y, simulated_delay_minutes AS d
    FROM stored_launches
), grouped AS (
    SELECT y, sum(d) AS s, count(d) AS c, max(d) AS m FROM parsed GROUP BY y
)
SELECT y::INT AS launch_year,
       CASE WHEN c > 0 THEN ((200 * s + 60 * c) // (120 * c))::DOUBLE / 100 END AS average_delay_hours,
       CASE WHEN m IS NOT NULL THEN ((200 * m + 60) // 120)::DOUBLE / 100 END AS max_delay_hours
FROM grouped
ORDER BY y NULLS LAST
