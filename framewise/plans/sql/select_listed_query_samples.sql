WITH {{ runs }}
SELECT run_name, query_name, test_id, iteration, module_name, function_full,
       cpu_time, t_idle, t_poor, t_ok, t_ideal, t_over
FROM kept
WHERE query_name IN ('q1', 'q2', 'q4', 'q5', 'q6', 'q7', 'q8')
