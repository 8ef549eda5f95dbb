WITH arrivals AS (
    SELECT *, time_bucket(INTERVAL 7 DAY, received_at, TIMESTAMP '2023-10-30 08:00:00') + INTERVAL 7 DAY AS first_run FROM ledger
), runs AS (
    SELECT unnest(generate_series(min(first_run), max(first_run), INTERVAL 7 DAY)) AS run_at FROM arrivals
), seen AS (
    SELECT run_at, region_name AS label, count(*) AS n_rows, count(*) FILTER (first_run = run_at) AS new_rows,
           coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0) AS value
    FROM runs
    JOIN arrivals ON received_at < run_at
    WHERE region_name IS NOT NULL
    GROUP BY run_at, region_name
)
SELECT run_at, label, row_number() OVER (run ORDER BY label) AS pos, n_rows, new_rows, value,
       CASE WHEN min(value) OVER run >= 0 AND max(value) OVER run > 0 THEN 100.0 * value / sum(value) OVER run END AS pct
FROM seen
WINDOW run AS (PARTITION BY run_at)
