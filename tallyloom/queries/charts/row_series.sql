SELECT row_id, row_number() OVER (ORDER BY row_id) AS pos, region_name AS label, if(isnan(revenue), NULL, revenue) AS value
FROM ledger
