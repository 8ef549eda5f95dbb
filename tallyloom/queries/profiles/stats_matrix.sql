WITH readings AS (
    FROM (UNPIVOT (SELECT COLUMNS('^(plan|actual)_')::DOUBLE FROM budget_grid) ON COLUMNS(*) INTO NAME column_name VALUE value)
    WHERE NOT isnan(value)
), figures AS (
    SELECT row_number() OVER (ORDER BY ordinal_position)::INTEGER AS col_pos, column_name,
           [coalesce(sum(value), 0), avg(value), max(value)] AS statistics
    FROM information_schema.columns
    LEFT JOIN readings USING (column_name)
    WHERE table_name = 'budget_grid' AND regexp_matches(column_name, '^(plan|actual)_')
    GROUP BY ordinal_position, column_name
), cells AS (
    SELECT unnest([1, 2, 3]) AS stat_pos, col_pos, unnest(['Sum', 'Mean', 'Max']) AS statistic, column_name,
           left(column_name, 14) AS heading, unnest(statistics) AS value
    FROM figures
)
SELECT *, coalesce(printf('%.2f', value), 'nan') AS shown FROM cells
