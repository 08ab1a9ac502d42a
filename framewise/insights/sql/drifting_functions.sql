WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name, test_id, function_full, avg(cpu_time) AS average,
       regr_slope(cpu_time, iteration) AS slope, corr(cpu_time, iteration) ** 2 AS r_squared
FROM cells
WHERE n_iterations >= 5
GROUP BY ALL
HAVING max(cpu_time) - min(cpu_time) > 1e-9 AND round(r_squared, 6) >= 0.8
