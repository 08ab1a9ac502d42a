WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name, test_id, function_full, min(cpu_time) AS min_cpu,
       quantile_cont(cpu_time, 0.25) AS p25, quantile_cont(cpu_time, 0.5) AS p50,
       quantile_cont(cpu_time, 0.75) AS p75, max(cpu_time) AS max_cpu,
       if(stddev_samp(cpu_time) < 1e-9, 0, stddev_samp(cpu_time)) AS std_cpu
FROM cells
GROUP BY ALL
