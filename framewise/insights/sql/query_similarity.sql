WITH {{ measured_lines }},
profiles AS (
    SELECT *, cost / sum(cost) OVER query AS share, cost / sqrt(sum(cost ** 2) OVER query) AS unit
    FROM (SELECT query_name, function_full, sum(cpu_time) AS cost FROM measured GROUP BY ALL)
    WHERE cost > 0
    WINDOW query AS (PARTITION BY query_name)
)
SELECT a.query_name AS query_a, b.query_name AS query_b, count(*) AS n_shared,
       sum(a.unit * b.unit) AS cosine, sum(least(a.share, b.share)) AS overlap
FROM profiles a JOIN profiles b
  ON a.function_full IS NOT DISTINCT FROM b.function_full AND a.query_name < b.query_name
GROUP BY ALL
