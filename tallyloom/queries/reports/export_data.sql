SELECT row_id, row_number() OVER (ORDER BY row_id) AS pos, received_at, booked_at,
       nullif(COLUMNS(['branch', 'account', 'month_name', 'region_name', 'category']), ''),
       if(isnan(revenue), NULL, revenue) AS revenue, if(isnan(expenses), NULL, expenses) AS expenses, units, if(isnan(adjustment), NULL, adjustment) AS adjustment,
       taxed, approved, nullif(note, '') AS note
FROM ledger
