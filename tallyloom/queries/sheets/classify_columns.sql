WITH cells AS (
    SELECT sheet_id, col_pos, headings[col_pos] AS column_name, nullif(cells[col_pos], '') AS cell
    FROM (SELECT *, generate_subscripts(headings, 1)::INTEGER AS col_pos FROM sheets)
    LEFT JOIN sheet_rows USING (sheet_id)
)
SELECT sheet_id, col_pos, column_name, count(cell) AS n_filled,
       if(bool_and(regexp_matches(cell, '^[\t-\r\x{85}\pZ]*[+-]?(\.?[0-9]|Infinity)')), 'numeric', 'categorical') AS kind,
       if(bool_and(regexp_full_match(
           cell, '[\t-\r\x{85}\pZ]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)[\t-\r\x{85}\pZ]*'
       )), 'numeric', 'categorical') AS strict_kind
FROM cells
GROUP BY ALL
