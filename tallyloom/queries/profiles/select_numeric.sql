SELECT row_id, if(isnan(revenue), NULL, revenue) AS revenue, if(isnan(expenses), NULL, expenses) AS expenses, units,
       if(isnan(adjustment), NULL, adjustment) AS adjustment
FROM ledger
