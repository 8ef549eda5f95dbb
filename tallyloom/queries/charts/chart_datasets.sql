WITH specs AS (
    SELECT row_number() OVER (ORDER BY chart_id)::INTEGER AS chart_pos, coalesce(kind, 'bar') AS kind, title,
           CASE kind WHEN 'pie' THEN label_col ELSE x_col END AS key,
           CASE kind WHEN 'line' THEN y_cols WHEN 'pie' THEN [value_col] ELSE [y_col] END AS measures
    FROM chart_specs
), numbers AS (
    FROM (
        UNPIVOT (SELECT row_id AS id, COLUMNS(['row_id', 'revenue', 'expenses', 'units', 'adjustment'])::DOUBLE FROM ledger)
        ON COLUMNS(* EXCLUDE id) INTO NAME name VALUE number
    )
    WHERE NOT isnan(number)
), texts AS (
    UNPIVOT (SELECT row_id AS id, COLUMNS(*)::VARCHAR FROM ledger) ON COLUMNS(* EXCLUDE id) INTO NAME name VALUE label
), known AS (
    SELECT list(column_name) AS names, list(column_name) FILTER (column_type IN ('BIGINT', 'DOUBLE')) AS numeric_names
    FROM (DESCRIBE ledger)
), checked AS (
    SELECT chart_pos, kind, coalesce(title, 'Chart ' || chart_pos) AS title, key, measures,
           list_contains((SELECT numeric_names FROM known), key) AS key_is_number,
           CASE WHEN kind NOT IN ('bar', 'line', 'pie') THEN 'unknown_type'
                WHEN (list_contains((SELECT names FROM known), key) AND len(measures) > 0
                      AND list_count(measures) = len(measures)
                      AND list_has_all((SELECT numeric_names FROM known), measures)) IS NOT TRUE THEN 'bad_column'
           END AS error
    FROM specs
), series AS (
    SELECT *, unnest(measures) AS series, generate_subscripts(measures, 1)::INTEGER AS series_pos
    FROM checked
    WHERE error IS NULL
), sums AS (
    SELECT chart_pos, series_pos, kind, title, series, k.number AS sort_key, min(t.label) AS label,
           coalesce(sum(m.number), 0) AS value
    FROM series
    JOIN texts t ON t.name = key
    LEFT JOIN numbers k ON k.id = t.id AND k.name = key
    LEFT JOIN numbers m ON m.id = t.id AND m.name = series.series
    WHERE NOT key_is_number OR k.number IS NOT NULL
    GROUP BY chart_pos, series_pos, kind, title, series, k.number, CASE WHEN NOT key_is_number THEN t.label END
), points AS (
    SELECT chart_pos, series_pos, row_number() OVER (one ORDER BY sort_key, label) AS pos, kind, title, series, label, value,
           CASE WHEN kind = 'pie' AND min(value) OVER one >= 0 AND max(value) OVER one > 0
                THEN 100.0 * value / sum(value) OVER one END AS pct
    FROM sums
    WINDOW one AS (PARTITION BY chart_pos, series_pos)
    QUALIFY kind != 'pie' OR pct IS NOT NULL
)
SELECT *, NULL AS error FROM points
UNION ALL
SELECT chart_pos, 0, 0, kind, title, NULL, NULL, NULL, NULL, coalesce(error, 'bad_pie')
FROM checked
WHERE error IS NOT NULL OR (kind = 'pie' AND chart_pos NOT IN (SELECT chart_pos FROM points))
