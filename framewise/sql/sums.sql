sums AS (
    SELECT *, t_poor / 2 + t_ok / 6 + t_ideal / 10 + t_over / 20 AS wall_time
    FROM (
        SELECT query_name, test_id, function_full, iteration,
               sum(COLUMNS('^(cpu_time|t_.*)$')) AS '\0'
        FROM lines
        GROUP BY query_name, test_id, function_full, iteration
    )
)
