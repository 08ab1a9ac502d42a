WITH {{ runs }},
accepted AS (
    SELECT run_name, regexp_extract(run_name, '^[0-9]+_[0-9]+_[0-9]+') AS run_date
    FROM runs
    WHERE run_date <> ''
    QUALIFY count(*) OVER (PARTITION BY run_date, query_name, test_id) = 1
),
contents AS (
    SELECT run_name, iteration, count(DISTINCT [module_name, function_full]) AS n_lines,
           sum(cpu_time) FILTER (isfinite(cpu_time)) AS cpu_time
    FROM kept
    GROUP BY ALL
)
SELECT run_date || '/' || report_path AS report_path, run_date, run_name, iteration,
       coalesce(n_lines, 0) AS n_lines, coalesce(cpu_time, 0) AS cpu_time
FROM planned JOIN accepted USING (run_name) LEFT JOIN contents USING (run_name, iteration)
