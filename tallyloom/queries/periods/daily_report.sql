WITH readings AS (
    SELECT time_bucket(INTERVAL 1 DAY, booked_at, TIMESTAMP '2023-11-01 08:00:00') AS period_start,
           unnest(['revenue', 'expenses', 'units']) AS measure,
           unnest([if(isnan(revenue), NULL, revenue), if(isnan(expenses), NULL, expenses), units::DOUBLE]) AS value
    FROM ledger
    WHERE booked_at IS NOT NULL
), periods AS (
    SELECT period_start, period_start + INTERVAL 1 DAY AS period_end, measure, count(*) AS n_rows, count(value) AS n_values,
           coalesce(sum(value), 0) AS total, avg(value) AS mean, min(value) AS minimum, max(value) AS maximum
    FROM readings
    GROUP BY period_start, measure
)
SELECT *, (sum(n_rows) OVER so_far)::BIGINT AS cum_rows, (sum(n_values) OVER so_far)::BIGINT AS cum_values,
       sum(total) OVER so_far AS cum_total, cum_total / nullif(cum_values, 0) AS cum_mean,
       min(minimum) OVER so_far AS cum_minimum, max(maximum) OVER so_far AS cum_maximum
FROM periods
WINDOW so_far AS (PARTITION BY measure ORDER BY period_start)
