WITH first_rows AS (
    SELECT sheet_id, headings, cells, row_number() OVER (PARTITION BY sheet_id ORDER BY line_id)::INTEGER AS pos
    FROM sheet_rows
    JOIN sheets USING (sheet_id)
    WHERE list_max(cells[:len(headings)]) != ''
    QUALIFY pos <= 8
)
SELECT sheet_id, pos, col_pos, headings[col_pos] AS column_name, coalesce(cells[col_pos], '') AS cell
FROM (SELECT *, generate_subscripts(headings, 1)::INTEGER AS col_pos FROM first_rows)
