WITH points AS (
    SELECT series, value, row_number() OVER (PARTITION BY series ORDER BY row_id) AS p, count(*) OVER (PARTITION BY series) AS n
    FROM (SELECT row_id, unnest(['revenue', 'expenses']) AS series, unnest([revenue, expenses]) AS value FROM ledger)
    WHERE NOT isnan(value)
)
SELECT series, (1 + (p - 1) * 1000 // n)::INTEGER AS bucket, min(p) AS first_pos, max(p) AS last_pos,
       first(p ORDER BY value, p) AS min_pos, first(p ORDER BY value DESC, p) AS max_pos,
       arg_min(value, p) AS first_value, arg_max(value, p) AS last_value, min(value) AS min_value, max(value) AS max_value
FROM points
GROUP BY ALL
