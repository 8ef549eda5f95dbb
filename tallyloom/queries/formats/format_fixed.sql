-- For values as large as 1e307, printf does not give every digit exactly.
SELECT row_id, measure, printf('%.0f', value) AS text_0, printf('%.1f', value) AS text_1, printf('%.2f', value) AS text_2,
       text_1 || '%' AS pct_text
FROM (
    SELECT row_id, unnest(['revenue', 'adjustment']) AS measure,
           unnest([if(isfinite(revenue), revenue, NULL), if(isfinite(adjustment), adjustment, NULL)]) AS value
    FROM ledger
)
