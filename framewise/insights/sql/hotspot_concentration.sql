WITH {{ measured_lines }},
costs AS (
    SELECT query_name, test_id, function_full, sum(cpu_time) AS cost FROM measured GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER ranking AS place, nullif(sum(cost) OVER series, 0) AS whole,
           sum(cost) OVER ranking AS running
    FROM costs
    WINDOW series AS (PARTITION BY query_name, test_id),
           ranking AS (series ORDER BY cost DESC, function_full)
)
SELECT query_name, test_id, sum(cost) AS cpu_time, count(*) FILTER (cost > 0) AS n_functions,
       min(place) FILTER (running / whole >= 0.5 - 1e-9) AS n_for_half,
       min(place) FILTER (running / whole >= 0.9 - 1e-9) AS n_for_90,
       sum((cost / whole) ** 2) AS concentration
FROM ranked
GROUP BY ALL
