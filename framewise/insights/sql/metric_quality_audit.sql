SELECT query_name, test_id, count(*) AS n_rows, count(*) - count(DISTINCT line) AS n_repeated,
       max(iteration) - count(DISTINCT iteration) AS n_missing_iterations,
       count(*) FILTER (function_full IS NULL) AS n_nameless,
       count(*) FILTER (isfinite(surplus) IS NOT TRUE) AS n_incomplete,
       count(*) FILTER (isfinite(surplus) AND surplus > 1e-6) AS n_tiers_above
FROM (
    SELECT *, p AS line, t_idle + t_poor + t_ok + t_ideal + t_over - cpu_time AS surplus
    FROM profile_samples p
)
GROUP BY ALL
