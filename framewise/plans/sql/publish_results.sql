WITH {{ tree }}, {{ tree_lines }}
SELECT query_name, test_id,
       query_name || if(test_id = 0, '', '/test' || test_id) || '/result.csv/' || query_name
           || '.csv' AS result_path,
       list_sort(['Function_(Full)'] || flatten([
           ['Average_of_' || m, 'Skewness_of_' || m]
               || [m || '_' || i FOR i IN range(1, n_iterations + 1)]
           FOR m IN ['CPU_Time', 'Wall_Time_Approx']
       ])) AS header,
       (SELECT count(DISTINCT [function_full]) FROM lines l
        WHERE (l.query_name, l.test_id) = (s.query_name, s.test_id)) AS n_rows
FROM series s
