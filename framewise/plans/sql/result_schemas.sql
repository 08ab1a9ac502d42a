WITH {{ tree }}, {{ tree_lines }},
named AS (
    SELECT query_name, test_id,
           unnest(['Function_(Full)'] || flatten([
               ['Average_of_' || m, 'Skewness_of_' || m]
                   || [m || '_' || i FOR i IN range(1, n_iterations + 1)]
               FOR m IN ['CPU_Time'] || [
                   'CPU_Time:Effective_Time:' || tier
                   FOR tier IN ['Idle', 'Poor', 'Ok', 'Ideal', 'Over']
               ]
           ])) AS column_name
    FROM series
)
SELECT query_name, test_id,
       row_number() OVER (PARTITION BY query_name, test_id ORDER BY column_name)::INT AS column_no,
       column_name, if(column_name = 'Function_(Full)', 'string', 'double') AS column_type
FROM named
