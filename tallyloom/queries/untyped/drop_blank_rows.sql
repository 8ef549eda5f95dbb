SELECT *
FROM ledger_text
WHERE concat(month_name, region_name, category, revenue, expenses, units, discount, paid, entry_date, spare) != ''
