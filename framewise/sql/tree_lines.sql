series AS (
    SELECT query_name, test_id, max(iteration) AS n_iterations
    FROM reports ANTI JOIN (FROM tree_files WHERE role = 'stray') USING (query_name, test_id)
    GROUP BY ALL
    HAVING bool_and(status = 'ok') AND count(DISTINCT nullif(iteration, 0)) = max(iteration)
),
lines AS (FROM good_lines SEMI JOIN series USING (query_name, test_id) WHERE iteration > 0)
