WITH {{ runs }},
current_runs AS (
    SELECT *,
           CASE WHEN max(modified_at) OVER series < '2021-08-20 00:00:00+00' THEN 'kept'
                WHEN min(modified_at) OVER series >= '2021-08-20 00:00:00+00' THEN 'added'
                ELSE 'replaced' END AS state
    FROM runs
    WHERE n_iterations >= 1
    WINDOW series AS (PARTITION BY query_name, test_id)
    QUALIFY row_number() OVER (series ORDER BY modified_at DESC, run_name DESC) = 1
),
cells AS (
    SELECT run_name, iteration, nullif(function_full, '') AS name, sum(cpu_time) AS x
    FROM kept
    GROUP BY ALL
),
frames AS (
    SELECT run_name, iteration, sum(if(isfinite(x), x, 0)) AS total
    FROM planned LEFT JOIN cells USING (run_name, iteration)
    GROUP BY ALL
)
SELECT query_name, test_id, run_name, state,
       (SELECT count(DISTINCT [name]) FROM cells c WHERE c.run_name = r.run_name) AS n_rows,
       (SELECT list(total ORDER BY iteration) FROM frames f WHERE f.run_name = r.run_name) AS totals
FROM current_runs r
