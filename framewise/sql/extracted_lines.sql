series AS (
    SELECT run_name, query_name, test_id, n_iterations
    FROM runs
    WHERE contains(run_name, '2021_8_19')
    QUALIFY count(*) OVER (PARTITION BY query_name, test_id) = 1
),
lines AS (FROM kept SEMI JOIN series USING (run_name))
