WITH {{ series_totals }},
with_median AS (
    SELECT query_name, test_id, iteration, cpu_time,
           median(cpu_time) OVER (PARTITION BY query_name, test_id) AS median_total
    FROM cells
    WHERE n_iterations >= 5
),
with_mad AS (
    SELECT *, median(abs(cpu_time - median_total)) OVER (PARTITION BY query_name, test_id) AS mad
    FROM with_median
)
SELECT *, 0.6745 * (cpu_time - median_total) / mad AS score
FROM with_mad
WHERE mad >= 1e-9 AND abs(score) > 3.5
