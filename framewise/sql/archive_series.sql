series AS (
    SELECT query_name, test_id, max(iteration) AS n_iterations,
           coalesce(sum(cpu_time) FILTER (isfinite(cpu_time)), 0) / max(iteration) AS cost
    FROM profile_samples
    GROUP BY ALL
)
