WITH {{ archive_series }}, {{ measured_lines }},
lines AS (SELECT * REPLACE (module_name AS function_full) FROM measured),
{{ statistics }}
SELECT query_name, test_id, function_full AS module_name, per_iteration AS cpu_times, average, skew
FROM cpu
