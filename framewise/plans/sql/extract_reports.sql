WITH {{ runs }}, {{ extracted_lines }}
SELECT query_name || '/test' || test_id || '/it' || iteration || '.csv' AS report_path,
       run_name, query_name, test_id, iteration, module_name, function_full,
       sum(COLUMNS('^(cpu_time|t_.*)$')) AS '\0'
FROM lines
GROUP BY run_name, query_name, test_id, iteration, module_name, function_full
