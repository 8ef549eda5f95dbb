-- A number is its digits times ten to its scale, so that it can be rounded exactly at any size.
WITH spelt AS (
    SELECT row_id, unnest([0, 0, 2, 1, 1]) AS places,
        unnest(['row_id', 'units', 'expenses', 'revenue', 'adjustment']) AS name,
        unnest([row_id::VARCHAR, units::VARCHAR, expenses::VARCHAR, revenue::VARCHAR, adjustment::VARCHAR]) AS text
    FROM ledger
), numbers AS (
    SELECT row_id, name, places, if(text::DOUBLE < 0, '-', '') AS sign,
        try_cast(regexp_replace(text, 'e.*|\D', '', 'g') AS HUGEINT) AS digits,
        coalesce(try_cast(split_part(text, 'e', 2) AS INTEGER), 0) - length(regexp_extract(text, '\.(\d+)', 1)) AS scale,
        if(places = 1 AND digits > 0, 3 * floor((length(digits::VARCHAR) + scale - 1) / 3), 0)::BIGINT AS exponent,
        scale + places - exponent AS shift,
        ('1' || repeat('0', least(-shift, 30)))::HUGEINT AS unit
    FROM spelt
), rounded AS (
    SELECT *, ltrim((digits + unit // 2) // unit || repeat('0', shift), '0') AS whole FROM numbers
), shown AS (
    SELECT row_id, name,
        sign || regexp_replace(repeat('0', 10 - length(whole)) || whole, '(.*)(...)(....)', '(\1) \2-\3') AS phone,
        sign || regexp_replace(repeat('0', 9 - length(whole)) || whole, '(.*)(....)', '\1-\2') AS postcode,
        sign || regexp_replace(repeat('0', 7 - length(whole)) || whole, '(.*)(...)(...)', '\1 \2 \3') AS spaced,
        sign || regexp_replace(repeat('0', 3 - length(whole)) || whole, '(.{1,3})(..)$', ' \1.\2') AS money,
        sign || if(
            whole = '10000',
            printf('1.0E%+d', exponent + 3),
            regexp_replace(repeat('0', 2 - length(whole)) || whole, '(.)$', '.\1') || printf('E%+d', exponent)
        ) AS engineering
    FROM rounded
)
SELECT row_id,
    max(phone) FILTER (name = 'row_id') AS phone_text,
    max(postcode) FILTER (name = 'row_id') AS postcode_text,
    max(spaced) FILTER (name = 'units') AS units_text,
    max(money) FILTER (name = 'expenses') AS expenses_text,
    max(engineering) FILTER (name = 'revenue') AS revenue_text,
    max(engineering) FILTER (name = 'adjustment') AS adjustment_text
FROM shown
GROUP BY row_id
