WITH regions AS (
    SELECT r_name AS label, count(*) AS n_rows, coalesce(sum(o_totalprice) FILTER (NOT isnan(o_totalprice)), 0) AS value
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE r_name IS NOT NULL
    GROUP BY r_name
)
SELECT label, row_number() OVER (ORDER BY label) AS pos, n_rows, value,
       CASE WHEN min(value) OVER () >= 0 AND max(value) OVER () > 0 THEN 100.0 * value / sum(value) OVER () END AS pct
FROM regions
