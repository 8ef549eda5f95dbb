WITH dated AS (
    SELECT time_bucket(INTERVAL 1 DAY, booked_at, TIMESTAMP '2023-11-01 08:00:00') AS period_start, region_name, received_at,
           received_at >= period_start + INTERVAL 1 DAY AS is_late, if(isnan(revenue), NULL, revenue) AS value
    FROM ledger
    WHERE booked_at IS NOT NULL AND region_name IS NOT NULL
)
SELECT period_start, region_name,
       count(*) FILTER (NOT is_late) AS first_rows, coalesce(sum(value) FILTER (NOT is_late), 0) AS first_total,
       count(*) AS final_rows, coalesce(sum(value), 0) AS final_total,
       time_bucket(INTERVAL 1 DAY, max(received_at), TIMESTAMP '2023-11-01 08:00:00') + INTERVAL 1 DAY AS settled_at
FROM dated
GROUP BY period_start, region_name
HAVING bool_or(is_late)
