WITH {{ archive_series }},
names AS (
    SELECT query_name, test_id,
           unnest(['Function_(Full)', 'Average_of_' || m, 'Skewness_of_' || m]
                  || [m || '_' || i FOR i IN range(1, n_iterations + 1)]) AS name
    FROM series, unnest(['CPU_Time'] || [
        'CPU_Time:Effective_Time:' || tier FOR tier IN ['Idle', 'Poor', 'Ok', 'Ideal', 'Over']
    ]) AS metrics(m)
)
SELECT query_name, test_id,
       query_name || if(test_id = 0, '', '/test' || test_id) || '/result.csv/' || query_name
           || '.csv' AS result_path,
       list(DISTINCT name ORDER BY name) AS header,
       (SELECT count(DISTINCT [function_full]) FROM profile_samples p
        WHERE (p.query_name, p.test_id) = (n.query_name, n.test_id)) AS n_rows
FROM names n
GROUP BY query_name, test_id
