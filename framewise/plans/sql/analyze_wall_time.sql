WITH {{ tree }}, {{ tree_lines }}, {{ statistics }}
SELECT query_name, test_id, function_full,
       cpu_time_list AS cpu_times, wall_time_list AS wall_times,
       COLUMNS('^(.*)_(avg|skew)$') AS '\2_\1'
FROM statistics
PIVOT (max(per_iteration) AS list, max(average) AS avg, max(skew) AS skew
       FOR metric IN ('cpu_time', 'wall_time'))
