WITH {{ runs }},
costs AS (
    SELECT run_name, query_name, make_timestamp(epoch_us(modified_at))::DATE AS run_day,
           coalesce(sum(cpu_time) FILTER (isfinite(cpu_time)), 0) / count(DISTINCT frame) AS cost
    FROM framed
    GROUP BY ALL
)
SELECT *, avg_cost / nullif(prior_week_cost, 0) AS ratio
FROM (
    SELECT query_name, run_day, count(*) AS n_runs, avg(cost) AS avg_cost,
           (SELECT avg(cost) FROM costs p
            WHERE p.query_name = c.query_name AND c.run_day - p.run_day BETWEEN 1 AND 7)
               AS prior_week_cost
    FROM costs c
    GROUP BY query_name, run_day
)
