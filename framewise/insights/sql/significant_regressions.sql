WITH {{ archive_lines }}, {{ statistics }},
estimates AS (
    SELECT query_name, test_id, function_full, avg(cpu_time) AS mean,
           var_samp(cpu_time) / count(*) AS noise,
           dense_rank() OVER (PARTITION BY query_name ORDER BY test_id) AS place
    FROM cells
    WHERE n_iterations >= 3
    GROUP BY query_name, test_id, function_full
)
SELECT b.query_name, b.test_id, b.function_full, a.test_id AS previous_test_id,
       b.mean - a.mean AS delta,
       if(sqrt(a.noise + b.noise) < 1e-9, NULL, delta / sqrt(a.noise + b.noise)) AS t_score
FROM estimates a JOIN estimates b
  ON a.query_name = b.query_name AND a.place + 1 = b.place
 AND a.function_full IS NOT DISTINCT FROM b.function_full
WHERE round(delta, 6) > 0.05 AND (t_score IS NULL OR round(t_score, 6) > 3)
