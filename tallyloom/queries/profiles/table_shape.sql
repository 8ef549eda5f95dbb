WITH sizes AS (
    SELECT 'ledger' AS table_name, count(*) AS n_rows FROM ledger
    UNION ALL SELECT 'ledger_text', count(*) FROM ledger_text
    UNION ALL SELECT 'budget_grid', count(*) FROM budget_grid
)
SELECT table_name, (ordinal_position - 1)::INTEGER AS col_pos, column_name,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS n_columns, n_rows
FROM sizes
JOIN information_schema.columns USING (table_name)
WHERE ordinal_position > 1
