WITH {{ archive_series }},
ratios AS (
    SELECT *, cost / median(cost) OVER (PARTITION BY query_name) AS ratio FROM series WHERE cost > 0
)
SELECT *, rank() OVER (ORDER BY round(relative_cost, 6)) AS test_rank
FROM (
    SELECT test_id, count(*) AS n_queries, exp(avg(ln(ratio))) AS relative_cost,
           first(query_name ORDER BY round(ratio, 6) DESC, query_name) AS worst_query
    FROM ratios
    GROUP BY ALL
)
