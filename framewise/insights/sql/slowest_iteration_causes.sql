WITH {{ archive_lines }}, {{ statistics }},
slowest AS (
    SELECT query_name, test_id, first(iteration ORDER BY round(whole, 6) DESC, iteration) AS chosen
    FROM (SELECT query_name, test_id, iteration, sum(cpu_time) AS whole FROM cells GROUP BY ALL)
    GROUP BY ALL
),
compared AS (
    SELECT query_name, test_id, chosen, function_full,
           max(cpu_time) FILTER (iteration = chosen) AS cpu_time,
           avg(cpu_time) FILTER (iteration <> chosen) AS usual_cpu_time
    FROM cells JOIN slowest USING (query_name, test_id)
    GROUP BY ALL
)
SELECT query_name, test_id,
       (row_number() OVER (
           PARTITION BY query_name, test_id
           ORDER BY round(cpu_time - usual_cpu_time, 6) DESC, function_full NULLS FIRST
       ))::INT AS cause_rank,
       chosen AS iteration, function_full, cpu_time, usual_cpu_time,
       cpu_time - usual_cpu_time AS excess
FROM compared
WHERE round(excess, 6) > 0
QUALIFY cause_rank <= 5
