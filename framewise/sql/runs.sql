directories AS (
    SELECT run_name, modified_at,
           'q' || nullif(regexp_extract(run_name, '_Q([0-9]+)', 1), '') AS query_name,
           try_cast(regexp_extract(run_name, '_TEST([0-9]+)', 1) AS BIGINT) AS test_id,
           try_cast(regexp_extract(run_name, '_IT([0-9]+)', 1) AS INT) AS n_iterations,
           query_name IS NOT NULL AND test_id IS NOT NULL AND n_iterations IS NOT NULL AS usable
    FROM profiler_runs
    WHERE is_dir
),
runs AS (SELECT * EXCLUDE (usable) FROM directories WHERE usable),
planned AS (
    SELECT *, query_name || '/test' || test_id || '/it' || iteration || '.csv' AS report_path
    FROM (SELECT *, unnest(range(1, n_iterations + 1))::INT AS iteration FROM runs)
),
framed AS (
    SELECT *, frame AS iteration
    FROM raw_samples JOIN runs USING (run_name)
    WHERE frame_domain = query_name AND frame BETWEEN 1 AND n_iterations
),
kept AS (SELECT * FROM framed WHERE module_name IN ('[Compiled Java code]', '[Dynamic code]'))
