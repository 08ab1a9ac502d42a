WITH {{ measured_samples }},
per_run AS (SELECT function_full, run_name, sum(cpu_time) AS cost FROM measured GROUP BY ALL),
costs AS (
    SELECT function_full, sum(cost) AS cpu_time,
           first(run_name ORDER BY round(cost, 6) DESC, run_name) AS top_run
    FROM per_run
    GROUP BY ALL
)
SELECT s.function_full, count(*) AS n_samples, count(DISTINCT run_name) AS n_runs,
       count(DISTINCT frame_domain) AS n_domains, c.cpu_time,
       c.cpu_time / (SELECT nullif(sum(cpu_time), 0) FROM measured) AS cpu_share,
       median(s.cpu_time) FILTER (isfinite(s.cpu_time)) AS median_sample, top_run
FROM raw_samples s JOIN costs c ON s.function_full IS NOT DISTINCT FROM c.function_full
GROUP BY s.function_full, c.cpu_time, top_run
