WITH readings AS (
    SELECT unnest(['revenue', 'expenses', 'units', 'adjustment']) AS column_name,
           unnest([if(isnan(revenue), NULL, revenue), if(isnan(expenses), NULL, expenses), units::DOUBLE, if(isnan(adjustment), NULL, adjustment)]) AS value
    FROM ledger
)
SELECT column_name, count(value) AS n_values,
       coalesce(sum(value), 0) AS total, avg(value) AS mean, max(value) AS maximum, min(value) AS minimum,
       round_even(total * 100, 0) / 100 AS total_2dp, round_even(mean * 100, 0) / 100 AS mean_2dp,
       round_even(maximum * 100, 0) / 100 AS maximum_2dp, round_even(minimum * 100, 0) / 100 AS minimum_2dp
FROM (SELECT unnest(['revenue', 'expenses', 'units', 'adjustment']) AS column_name)
LEFT JOIN readings USING (column_name)
GROUP BY column_name
