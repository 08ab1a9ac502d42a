WITH {{ tree }},
expected AS (
    SELECT query_name, test_id, unnest(range(1, max(iteration) + 1))::INT AS iteration
    FROM tree_files
    GROUP BY query_name, test_id
)
SELECT file_path, query_name, test_id, iteration,
       if(role = 'stray', 'stray_file', 'empty_report') AS problem
FROM tree_files
WHERE role = 'stray' OR (role = 'report' AND file_text = '')
UNION ALL
SELECT query_name || if(test_id = 0, '', '/test' || test_id) || '/it' || iteration || '.csv',
       query_name, test_id, iteration, 'missing_iteration'
FROM expected ANTI JOIN tree_files USING (query_name, test_id, iteration)
