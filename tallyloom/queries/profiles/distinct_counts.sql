UNPIVOT (
    SELECT count(DISTINCT COLUMNS(['received_at', 'booked_at', 'branch', 'account', 'month_name', 'region_name', 'category', 'note']))
    FROM ledger
) ON COLUMNS(*) INTO NAME column_name VALUE n_unique
