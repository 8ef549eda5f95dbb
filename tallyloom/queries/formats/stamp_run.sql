SELECT report_id, strftime(started_at, '%Y-%m-%d %H:%M') AS generated_at, strftime(started_at, '%Y-%m-%d') AS generated_on,
       replace(coalesce(report_name, 'Automated Report'), ' ', '_') || strftime(started_at, '_%Y%m%d_%H%M%S') AS output_name
FROM report_configs
