WITH readings AS (
    SELECT branch, unnest(['revenue', 'expenses', 'units']) AS series,
           unnest([if(isnan(revenue), NULL, revenue), if(isnan(expenses), NULL, expenses), units::DOUBLE]) AS value
    FROM ledger
), sums AS (
    SELECT branch, section, series, label, coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS value
    FROM (
        SELECT branch, unnest(['bar', 'line', 'line', 'pie']) AS section,
               unnest(['revenue', 'revenue', 'expenses', 'revenue']) AS series,
               unnest([region_name, month_name, month_name, category]) AS label,
               unnest([revenue, revenue, expenses, revenue]) AS amount
        FROM ledger
    )
    WHERE branch IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
)
SELECT branch, section, series, row_number() OVER (one ORDER BY label) AS pos, label, value,
       CASE WHEN section = 'pie' AND min(value) OVER one >= 0 AND max(value) OVER one > 0
            THEN 100.0 * value / sum(value) OVER one END AS pct
FROM sums
WINDOW one AS (PARTITION BY branch, section, series)
UNION ALL
SELECT branch, unnest(['sum', 'mean', 'max', 'min']), series, 1, NULL,
       unnest([coalesce(sum(value), 0), avg(value), max(value), min(value)]), NULL
FROM readings
WHERE branch IS NOT NULL
GROUP BY branch, series
