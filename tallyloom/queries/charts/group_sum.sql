SELECT region_name AS label, row_number() OVER (ORDER BY region_name) AS pos, coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0) AS value
FROM ledger
WHERE region_name IS NOT NULL
GROUP BY region_name
