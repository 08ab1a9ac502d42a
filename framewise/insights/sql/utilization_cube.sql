WITH {{ measured_lines }}
SELECT *, t_poor / 2 + t_ok / 6 + t_ideal / 10 + t_over / 20 AS wall_time,
       (t_poor + t_ok + t_ideal + t_over) / nullif(wall_time, 0) AS parallelism
FROM (
    SELECT grouping(query_name, test_id, module_name)::INT AS rolled_up,
           query_name, test_id, module_name, count(*) AS n_rows,
           sum(COLUMNS('^(cpu_time|t_.*)$')) AS '\0'
    FROM measured
    GROUP BY CUBE (query_name, test_id, module_name)
)
