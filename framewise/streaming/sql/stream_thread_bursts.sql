WITH {{ measured_samples }},
gaps AS (
    SELECT *, sampled_at > lag(sampled_at) OVER thread + INTERVAL 5 SECONDS AS is_break
    FROM measured
    WHERE thread_id IS NOT NULL AND sampled_at IS NOT NULL
    WINDOW thread AS (PARTITION BY run_name, thread_id ORDER BY sampled_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY run_name, thread_id ORDER BY sampled_at)
                  AS burst
    FROM gaps
)
SELECT run_name, thread_id, min(sampled_at) AS first_at, max(sampled_at) AS last_at,
       count(*) AS n_samples, sum(cpu_time) AS cpu_time
FROM numbered
GROUP BY run_name, thread_id, burst
