WITH points AS (
    SELECT branch, booked_on, booked_on - DATE '2023-11-01' AS x, coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0) AS y
    FROM (SELECT *, booked_at::DATE AS booked_on FROM ledger)
    WHERE branch IS NOT NULL AND booked_on IS NOT NULL
    GROUP BY branch, booked_on
)
SELECT branch, count(*) AS n_days, max(booked_on) AS last_day,
       if(n_days > 1, regr_slope(y, x), NULL) AS slope, if(n_days > 1, regr_intercept(y, x), NULL) AS intercept,
       intercept + slope * (max(x) + 7) AS next_week
FROM points
GROUP BY branch
