SELECT *, CASE WHEN min(value) OVER () >= 0 AND max(value) OVER () > 0 THEN 100.0 * value / sum(value) OVER () END AS pct
FROM (SELECT row_id, category AS label, if(isnan(revenue), NULL, revenue) AS value FROM ledger)
