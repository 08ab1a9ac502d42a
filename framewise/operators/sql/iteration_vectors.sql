WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name, test_id, function_full, n_iterations,
       list(COLUMNS('^(cpu_time|t_.*)$') ORDER BY iteration) AS '\0'
FROM cells
GROUP BY query_name, test_id, function_full, n_iterations
