WITH slices AS (
    SELECT category AS label, coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0) AS value
    FROM ledger
    WHERE category IS NOT NULL
    GROUP BY category
), shares AS (
    SELECT label, row_number() OVER (ORDER BY label) AS pos, value,
           CASE WHEN min(value) OVER () >= 0 AND max(value) OVER () > 0 THEN 100.0 * value / sum(value) OVER () END AS pct
    FROM slices
)
SELECT *, printf('%.1f%%', pct) AS pct_text FROM shares
