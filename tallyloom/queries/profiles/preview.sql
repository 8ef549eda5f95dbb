SELECT row_number() OVER (ORDER BY row_id)::INTEGER AS pos,
       * REPLACE (if(isnan(revenue), NULL, revenue) AS revenue, if(isnan(expenses), NULL, expenses) AS expenses, if(isnan(adjustment), NULL, adjustment) AS adjustment)
FROM ledger
ORDER BY row_id
LIMIT 10
