WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name, test_id, function_full, average FROM cpu
