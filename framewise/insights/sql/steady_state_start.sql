WITH {{ series_totals }},
starts AS (
    SELECT *, [k FOR k IN range(1, n_iterations - 1)
               IF list_min(per_iteration[k:]) > 0
               AND list_max(per_iteration[k:]) <= 1.25 * list_min(per_iteration[k:]) + 1e-9
              ][1]::INT AS steady_from
    FROM cpu
)
SELECT query_name, test_id, n_iterations, steady_from,
       list_avg(per_iteration[steady_from:]) AS steady_cpu_time, average AS overall_cpu_time
FROM starts
