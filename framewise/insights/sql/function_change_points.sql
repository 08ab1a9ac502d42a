WITH {{ archive_series }}, {{ measured_lines }},
costs AS (
    SELECT query_name, test_id, function_full, sum(cpu_time) / max(n_iterations) AS y
    FROM measured JOIN series USING (query_name, test_id)
    GROUP BY ALL
),
major AS (
    SELECT query_name, function_full
    FROM costs
    GROUP BY query_name, function_full
    QUALIFY sum(y) > 0.01 * sum(sum(y)) OVER (PARTITION BY query_name)
),
splits AS (
    SELECT m.query_name, m.function_full, s.test_id AS change_test_id,
           avg(coalesce(y, 0)) OVER earlier AS mean_before,
           avg(coalesce(y, 0)) OVER onward AS mean_after,
           count(*) OVER earlier AS k, count(*) OVER onward AS rest
    FROM major m
    JOIN series s ON s.query_name = m.query_name
    LEFT JOIN costs c ON (c.query_name, c.test_id) = (s.query_name, s.test_id)
                     AND c.function_full IS NOT DISTINCT FROM m.function_full
    WINDOW tests AS (PARTITION BY m.query_name, m.function_full ORDER BY s.test_id),
           earlier AS (tests ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           onward AS (tests ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
best AS (
    SELECT *, k * rest / (k + rest) * (mean_before - mean_after) ** 2 AS score
    FROM splits
    QUALIFY score >= max(score) OVER (PARTITION BY query_name, function_full) - 1e-9
)
SELECT query_name, function_full, change_test_id, mean_before, mean_after
FROM best
QUALIFY k = min(k) OVER (PARTITION BY query_name, function_full)
