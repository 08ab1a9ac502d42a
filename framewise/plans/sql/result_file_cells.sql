WITH {{ archive_lines }}, {{ statistics }},
named AS (
    SELECT query_name, test_id, function_full,
           unnest(['Function_(Full)', 'Average_of_CPU_Time', 'Skewness_of_CPU_Time']
                  || ['CPU_Time_' || i FOR i IN range(1, n_iterations + 1)]) AS column_name,
           unnest([NULL, average, skew] || per_iteration) AS cell
    FROM cpu
)
SELECT query_name, test_id, function_full, column_name,
       (row_number() OVER (
           PARTITION BY query_name, test_id, function_full ORDER BY column_name
       ))::INT AS column_no,
       cell
FROM named
QUALIFY column_name <> 'Function_(Full)'
