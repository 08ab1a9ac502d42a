WITH {{ archive_series }}, {{ measured_lines }},
functions AS (
    SELECT query_name, test_id, function_full,
           sum(t_poor + t_ok + t_ideal + t_over) / max(n_iterations) AS busy,
           sum(t_poor / 2 + t_ok / 6 + t_ideal / 10 + t_over / 20) / max(n_iterations) AS wall,
           dense_rank() OVER (PARTITION BY query_name ORDER BY test_id) AS place
    FROM measured JOIN series USING (query_name, test_id)
    GROUP BY query_name, test_id, function_full
)
SELECT b.query_name, b.test_id, b.function_full, a.test_id AS previous_test_id,
       b.busy / b.wall AS parallelism, a.busy / a.wall AS previous_parallelism,
       b.wall - b.busy / previous_parallelism AS lost_wall_time
FROM functions a JOIN functions b
  ON a.query_name = b.query_name AND a.place + 1 = b.place
 AND a.function_full IS NOT DISTINCT FROM b.function_full
WHERE a.wall > 0 AND b.wall > 0 AND round(lost_wall_time, 6) > 0.05
