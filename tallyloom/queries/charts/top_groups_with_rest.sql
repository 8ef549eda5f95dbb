WITH ranked AS (
    SELECT region_name, account, coalesce(sum(units), 0) AS value,
           least(row_number() OVER (PARTITION BY region_name ORDER BY value DESC, account), 10)::INTEGER AS pos
    FROM ledger
    WHERE region_name IS NOT NULL AND account IS NOT NULL
    GROUP BY region_name, account
), slices AS (
    SELECT region_name, pos, if(pos = 10, '(other)', min(account)) AS label, sum(value)::BIGINT AS value, count(*) AS n_groups
    FROM ranked
    GROUP BY region_name, pos
)
SELECT *, CASE WHEN min(value) OVER pie >= 0 AND max(value) OVER pie > 0 THEN 100.0 * value / sum(value) OVER pie END AS pct
FROM slices
WINDOW pie AS (PARTITION BY region_name)
