WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name, test_id, function_full, per_iteration[1] AS first_cpu_time,
       list_avg(per_iteration[2:]) AS later_cpu_time,
       first_cpu_time - later_cpu_time AS warmup_cost,
       first_cpu_time / nullif(later_cpu_time, 0) AS warmup_ratio
FROM cpu
WHERE n_iterations >= 3 AND first_cpu_time > greatest(0.05, 2 * later_cpu_time) + 1e-9
