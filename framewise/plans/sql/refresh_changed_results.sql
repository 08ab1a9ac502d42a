WITH {{ exports }},
before AS (WITH {{ archive_lines }}, {{ statistics }} SELECT * FROM cpu),
changed AS (
    SELECT query_name, test_id, max(iteration) AS n_iterations
    FROM (FROM profile_samples UNION ALL BY NAME FROM winners)
    GROUP BY ALL
    HAVING count(export_id) > 0
),
after AS (WITH series AS (FROM changed), lines AS (FROM merged), {{ statistics }} SELECT * FROM cpu)
SELECT query_name, test_id, function_full, n_iterations, max(old_average) AS old_average,
       max(new_average) AS new_average, max(new_skew) AS new_skew
FROM (
    SELECT query_name, test_id, function_full, average AS old_average FROM before
    UNION ALL BY NAME
    SELECT query_name, test_id, function_full, average AS new_average, skew AS new_skew FROM after
)
JOIN changed USING (query_name, test_id)
GROUP BY ALL
