WITH rounded AS (
    SELECT row_id,
           date_trunc('second', booked_at + INTERVAL 500 MILLISECONDS) AS booked,
           date_trunc('millisecond', received_at + INTERVAL 500 MICROSECONDS) AS received,
           date_diff('microsecond', booked_at, received_at) AS delay,
           (abs(delay) + 50000) // 100000 AS tenths
    FROM ledger
)
SELECT row_id,
       strftime(booked, '%A, %B %-d, %Y') AS booked_day_text,
       strftime(booked, '%-I:%M %p') AS booked_time_text,
       strftime(received, '%Y-%m-%d %H:%M:%S.%g') AS received_text,
       if(delay < 0, '-', '')
           || printf('%d:%02d:%02d.%d', tenths // 36000, tenths // 600 % 60, tenths // 10 % 60, tenths % 10) AS delay_text
FROM rounded
