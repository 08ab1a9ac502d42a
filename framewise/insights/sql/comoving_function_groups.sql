WITH RECURSIVE {{ archive_series }},
lines AS (FROM profile_samples WHERE function_full IS NOT NULL),
{{ statistics }},
active AS (
    SELECT * FROM cpu
    WINDOW whole AS (PARTITION BY query_name, test_id)
    QUALIFY round(average / nullif(sum(average) OVER whole, 0), 6) > 0.01
        AND n_iterations >= 6 AND list_max(per_iteration) - list_min(per_iteration) > 1e-9
),
active_cells AS (FROM cells SEMI JOIN active USING (query_name, test_id, function_full)),
correlations AS (
    SELECT query_name, test_id, a.function_full AS one, b.function_full AS other,
           round(corr(a.cpu_time, b.cpu_time), 6) > 0.8 AS is_high
    FROM active_cells a JOIN active_cells b USING (query_name, test_id, iteration)
    GROUP BY ALL
),
links AS (
    SELECT one, other FROM correlations
    GROUP BY ALL
    HAVING count_if(is_high) >= greatest(2, count(*) / 2)
),
reached AS (
    SELECT function_full, function_full AS member FROM active
    UNION
    SELECT function_full, other FROM reached JOIN links ON member = one
)
SELECT function_full, min(member) AS group_name, count(*) AS group_size
FROM reached
GROUP BY ALL
