WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name, test_id, function_full, n_iterations,
       COLUMNS('^(.*)_(avg|skew)$') AS '\2_\1'
FROM (SELECT * EXCLUDE (per_iteration) FROM statistics)
PIVOT (max(average) AS avg, max(skew) AS skew
       FOR metric IN ('cpu_time', 't_idle', 't_poor', 't_ok', 't_ideal', 't_over', 'wall_time'))
