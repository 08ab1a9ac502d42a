WITH {{ runs }}, {{ measured_samples }}
SELECT *, cpu_time / nullif(sum(cpu_time) OVER (PARTITION BY run_name), 0) AS cpu_share
FROM (
    SELECT run_name,
           CASE WHEN usable IS NULL THEN 'unknown_run'
                WHEN NOT usable THEN 'bad_name'
                WHEN frame_domain IS NULL OR frame IS NULL THEN 'no_frame'
                WHEN frame_domain <> query_name THEN 'other_domain'
                WHEN frame NOT BETWEEN 1 AND n_iterations THEN 'outside_range'
                WHEN module_name IN ('[Compiled Java code]', '[Dynamic code]') THEN 'kept'
                ELSE 'other_module' END AS outcome,
           count(*) AS n_samples, sum(cpu_time) AS cpu_time
    FROM measured LEFT JOIN directories USING (run_name)
    GROUP BY ALL
)
