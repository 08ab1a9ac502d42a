WITH {{ runs }},
judged AS (
    SELECT run_name, query_name, test_id, n_iterations,
           CASE WHEN NOT is_dir THEN 'not_directory'
                WHEN NOT contains(run_name, '2021_8_19') THEN 'no_match'
                WHEN query_name IN ('q3', 'q9') THEN 'excluded'
                WHEN NOT usable THEN 'bad_name' END AS refusal
    FROM profiler_runs LEFT JOIN directories USING (run_name)
),
decided AS (
    SELECT *, coalesce(refusal, if(
        count(*) OVER (PARTITION BY query_name, test_id, refusal) > 1, 'shared_series', 'planned'
    )) AS outcome
    FROM judged
)
SELECT run_name, outcome,
       [query_name || '/test' || test_id || '/it' || i || '.csv'
        FOR i IN range(1, if(outcome = 'planned', n_iterations, 0) + 1)] AS report_paths
FROM decided
