WITH {{ measured_lines }},
costs AS (
    SELECT query_name, function_short, function_full, sum(cpu_time) AS cost
    FROM measured
    WHERE function_short IS NOT NULL AND function_full IS NOT NULL
    GROUP BY ALL
)
SELECT query_name, function_short, count(*) AS n_signatures, sum(cost) AS cpu_time,
       first(function_full ORDER BY round(cost, 6) DESC, function_full) AS top_function,
       first(cost ORDER BY round(cost, 6) DESC, function_full) / nullif(sum(cost), 0) AS top_share
FROM costs
GROUP BY ALL
HAVING count(*) > 1
