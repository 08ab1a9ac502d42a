WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name, test_id, (row_number() OVER ranking)::INT AS hotspot_rank, function_full,
       average AS avg_cpu_time, average / sum(average) OVER whole AS cpu_share,
       least(sum(average) OVER ranking / sum(average) OVER whole, 1) AS running_share
FROM cpu
WINDOW whole AS (PARTITION BY query_name, test_id),
       ranking AS (whole ORDER BY round(average, 6) DESC, function_full NULLS FIRST)
QUALIFY hotspot_rank <= 10 AND round(average, 6) > 0
