WITH {{ archive_lines }}, {{ statistics }}
SELECT * EXCLUDE (per_iteration) FROM cpu
