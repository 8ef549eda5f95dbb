WITH cells AS (
    SELECT sheet_id, col_pos, headings[col_pos] AS column_name, nullif(cells[col_pos], '') AS cell
    FROM (SELECT *, generate_subscripts(headings, 1)::INTEGER AS col_pos FROM sheets)
    LEFT JOIN sheet_rows USING (sheet_id)
), classes AS (
    SELECT sheet_id, col_pos, column_name, count(cell) AS n_filled,
           coalesce(bool_and(regexp_matches(cell, '^[\t-\r\x{85}\pZ]*[+-]?(\.?[0-9]|Infinity)')), false) AS is_number_like
    FROM cells
    GROUP BY ALL
), roles AS (
    SELECT sheet_id, coalesce(min(col_pos) FILTER (NOT is_number_like), 1) AS category_pos,
           coalesce(min(col_pos) FILTER (is_number_like), max(col_pos)) AS value_pos,
           min(col_pos) FILTER (regexp_matches(
               lower(regexp_replace(column_name, '[^ -~]', '?', 'g')), 'date|month|week|day|year|period'
           )) AS time_pos
    FROM classes
    GROUP BY sheet_id
    HAVING sum(n_filled) > 0
)
SELECT roles.*, headings[category_pos] AS category_column, headings[value_pos] AS value_column, headings[time_pos] AS time_column
FROM roles
JOIN sheets USING (sheet_id)
