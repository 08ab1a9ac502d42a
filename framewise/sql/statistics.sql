{{ sums }},
grid AS (
    SELECT query_name, test_id, function_full, n_iterations,
           unnest(range(1, n_iterations + 1))::INT AS iteration
    FROM (SELECT DISTINCT query_name, test_id, function_full FROM lines)
    JOIN series USING (query_name, test_id)
),
cells AS (
    SELECT g.*, if(isfinite(COLUMNS('^(.*_time|t_.*)$')), COLUMNS('^(.*_time|t_.*)$'), 0) AS '\0'
    FROM grid g LEFT JOIN sums s
      ON (g.query_name, g.test_id, g.iteration) = (s.query_name, s.test_id, s.iteration)
     AND g.function_full IS NOT DISTINCT FROM s.function_full
),
centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY query_name, test_id, function_full, metric) AS d
    FROM cells
    UNPIVOT (x FOR metric IN (cpu_time, t_idle, t_poor, t_ok, t_ideal, t_over, wall_time))
),
statistics AS (
    SELECT * REPLACE (if(abs(skew) <= 1e-9, 0, skew) AS skew)
    FROM (
        SELECT query_name, test_id, function_full, n_iterations, metric,
               list(x ORDER BY iteration) AS per_iteration, avg(x) AS average,
               CASE WHEN count(*) >= 3 AND max(x) - min(x) >= 1e-9 THEN
                   count(*) / (count(*) - 1) / (count(*) - 2) * sum(d ** 3) / var_samp(x) ** 1.5
               END AS skew
        FROM centred
        GROUP BY ALL
    )
),
cpu AS (SELECT * EXCLUDE (metric) FROM statistics WHERE metric = 'cpu_time')
