WITH {{ archive_series }}, {{ measured_lines }},
gains AS (
    SELECT query_name, test_id, function_full,
           sum(t_poor / 2 + t_ok / 6 + t_ideal / 10 + t_over / 20) / max(n_iterations) AS wall_time,
           sum(6 * t_poor + t_ok) / 15 / max(n_iterations) AS saving
    FROM measured JOIN series USING (query_name, test_id)
    GROUP BY ALL
)
SELECT query_name, test_id,
       (row_number() OVER (whole ORDER BY round(saving, 9) DESC, function_full NULLS FIRST))::INT
           AS gain_rank,
       function_full, wall_time, saving,
       sum(wall_time) OVER whole / (sum(wall_time) OVER whole - saving) AS speedup
FROM gains
WINDOW whole AS (PARTITION BY query_name, test_id)
QUALIFY gain_rank <= 5 AND round(saving, 9) > 0
