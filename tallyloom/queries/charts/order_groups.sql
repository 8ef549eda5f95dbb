SELECT 'account' AS key_column, account AS label, count(*) AS n_rows,
       row_number() OVER (ORDER BY account) AS sorted_pos, row_number() OVER (ORDER BY min(row_id)) AS first_seen_pos
FROM ledger
WHERE account IS NOT NULL
GROUP BY account
UNION ALL
SELECT 'units', units::VARCHAR, count(*), row_number() OVER (ORDER BY units), row_number() OVER (ORDER BY min(row_id))
FROM ledger
WHERE units IS NOT NULL
GROUP BY units
