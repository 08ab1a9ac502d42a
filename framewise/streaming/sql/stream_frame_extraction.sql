WITH {{ runs }}, {{ measured_samples }}
SELECT run_name, query_name, test_id, frame AS iteration, count(*) AS n_samples,
       sum(cpu_time) AS cpu_time,
       sum(t_poor / 2 + t_ok / 6 + t_ideal / 10 + t_over / 20) AS wall_time
FROM measured JOIN runs USING (run_name)
WHERE frame_domain = query_name AND frame BETWEEN 1 AND n_iterations
  AND module_name IN ('[Compiled Java code]', '[Dynamic code]')
GROUP BY ALL
