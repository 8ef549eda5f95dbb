WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM budget_grid) ON COLUMNS(*) INTO NAME column_name VALUE cell
), readings AS (
    SELECT (ordinal_position - 1)::INTEGER AS col_pos, column_name, data_type, cell, (SELECT count(*) FROM budget_grid) AS n_rows,
           if(data_type = 'BOOLEAN', (cell = 'true')::DOUBLE, nullif(try_cast(cell AS DOUBLE), 'NaN')) AS value
    FROM information_schema.columns
    LEFT JOIN cells USING (column_name)
    WHERE table_name = 'budget_grid' AND ordinal_position > 1
), figures AS (
    SELECT col_pos, column_name,
           if(data_type = 'BOOLEAN', count(cell) = max(n_rows), data_type NOT IN ('VARCHAR', 'TIMESTAMP')) AS measured,
           if(measured, coalesce(sum(value), 0), NULL) AS total, if(measured, avg(value), NULL) AS mean,
           if(measured, max(value), NULL) AS maximum, if(measured, NULL, count(DISTINCT cell)) AS n_unique
    FROM readings
    GROUP BY col_pos, column_name, data_type
)
SELECT * EXCLUDE measured,
       if(measured, printf('sum=%.2f | avg=%.2f | max=%.2f', total, coalesce(mean, 'NaN'), coalesce(maximum, 'NaN')),
          n_unique || ' unique values') AS summary
FROM figures
