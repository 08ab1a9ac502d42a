WITH {{ tree }},
costs AS (
    SELECT file_path, sum(cpu_time) FILTER (isfinite(cpu_time)) AS cost FROM good_lines GROUP BY ALL
)
SELECT query_name, test_id, max(iteration) AS n_iterations, count(*) AS n_reports,
       count(*) FILTER (status <> 'ok') AS n_damaged,
       coalesce(sum(n_lines) FILTER (status = 'ok'), 0)::BIGINT AS n_lines,
       coalesce(sum(cost) FILTER (status = 'ok'), 0) AS cpu_time,
       bool_and(status = 'ok') AND count(DISTINCT nullif(iteration, 0)) = max(iteration) AS is_ready
FROM reports LEFT JOIN costs USING (file_path)
GROUP BY ALL
