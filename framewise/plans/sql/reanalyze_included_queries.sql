WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name, test_id, function_full,
       max(average) FILTER (metric = 'cpu_time') AS avg_cpu_time,
       max(average) FILTER (metric = 'wall_time' AND query_name IN ('q1', 'q2', 'q7', 'q999'))
           AS avg_wall_time
FROM statistics
GROUP BY ALL
