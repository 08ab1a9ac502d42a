WITH {{ archive_lines }}, {{ statistics }},
with_total AS (
    SELECT *, sum(cpu_time) OVER (PARTITION BY query_name, test_id, iteration) AS whole
    FROM cells
    WHERE n_iterations >= 3
),
shares AS (
    SELECT query_name, test_id, function_full, avg(cpu_time) AS average,
           covar_pop(cpu_time, whole) / var_pop(whole) AS variance_share
    FROM with_total
    GROUP BY ALL
    HAVING max(whole) - min(whole) > 1e-9
)
SELECT query_name, test_id,
       (row_number() OVER (
           PARTITION BY query_name, test_id
           ORDER BY round(variance_share, 6) DESC, function_full NULLS FIRST
       ))::INT AS noise_rank,
       function_full, average, variance_share
FROM shares
WHERE round(variance_share, 6) > 0
QUALIFY noise_rank <= 5
