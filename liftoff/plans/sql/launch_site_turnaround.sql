-- Hours between successive launches of each launch site (DuckDB).
WITH parsed AS (
    SELECT json_extract(raw_data, '$.launchpad')::VARCHAR AS site_key,
           json_extract_string(raw_data, '$.launchpad') AS site_text,
           json_extract_string(raw_data, '$.date_utc') AS d
    FROM stored_launches
), launches AS (
    SELECT site_key, site_text,
           try_cast(regexp_extract(d, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
                    coalesce(nullif(regexp_extract(d, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)', 1), ''), '00:00:00')
                    AS TIMESTAMP) AS ts
    FROM parsed WHERE site_key <> 'null'
), gaps AS (
    SELECT site_key, site_text, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY site_key ORDER BY ts) AS gap
    FROM launches WHERE ts IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY site_key ORDER BY gap NULLS LAST) AS place,
           count(gap) OVER (PARTITION BY site_key) AS n
    FROM gaps
), summed AS (
    SELECT any_value(site_text) AS site, count(*) AS launches, 2 * min(gap) AS least, 2 * max(gap) AS most,
           sum(CASE WHEN place = (n + 1) // 2 THEN gap END) + sum(CASE WHEN place = n // 2 + 1 THEN gap END) AS middle
    FROM placed GROUP BY site_key
)
-- Each value is twice a gap in microseconds, rounded half up to hundredths of an hour.
SELECT site AS launch_site_id, launches::BIGINT AS total_launches,
       ((least * 100 + 3600000000) // 7200000000)::DOUBLE / 100 AS shortest_gap_hours,
       ((middle * 100 + 3600000000) // 7200000000)::DOUBLE / 100 AS median_gap_hours,
       ((most * 100 + 3600000000) // 7200000000)::DOUBLE / 100 AS longest_gap_hours
FROM summed
