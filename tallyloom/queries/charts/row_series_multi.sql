SELECT row_id, unnest(['revenue', 'expenses']) AS series, unnest([1, 2]) AS series_pos, pos, month_name AS label,
       unnest([if(isnan(revenue), NULL, revenue), if(isnan(expenses), NULL, expenses)]) AS value
FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS pos FROM ledger)
