SELECT row_id, column_name, coalesce(text, '') AS preview_text, coalesce(nullif(text, ''), '(blank)') AS key_text,
       left(preview_text, 14) AS short_text
FROM (
    SELECT row_id, unnest(['region_name', 'category', 'units', 'approved']) AS column_name,
           unnest([region_name, category, units::VARCHAR, approved::VARCHAR]) AS text
    FROM ledger
)
