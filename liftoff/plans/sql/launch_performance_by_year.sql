-- Success percentage per launch year, exact half-up rounding (DuckDB).
WITH parsed AS (
    SELECT year(try_cast(regexp_extract(json_extract_string(raw_data, '$.date_utc'), '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS y,
           lower(regexp_replace(json_extract_string(raw_data, '$.success'), '^\s+|\s+$', '', 'g')) AS s
    FROM stored_launches
), grouped AS (
    SELECT y, count(*) FILTER (WHERE s IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1')) AS ok, count(*) AS n
    FROM parsed GROUP BY y
)
SELECT y::INT AS launch_year,
       ok::BIGINT AS successful_launches,
       n::BIGINT AS total_launches,
       ((2 * ok * 10000 + n) // (2 * n))::DOUBLE / 100 AS success_rate_percentage
FROM grouped
ORDER BY y NULLS LAST
