SELECT series, month_name AS label, dense_rank() OVER (ORDER BY month_name) AS pos,
       coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS value
FROM (SELECT month_name, unnest(['revenue', 'expenses']) AS series, unnest([revenue, expenses]) AS amount FROM ledger)
WHERE month_name IS NOT NULL
GROUP BY series, month_name
