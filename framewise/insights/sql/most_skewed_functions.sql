WITH {{ archive_lines }}, {{ statistics }}
SELECT query_name,
       (row_number() OVER (
           PARTITION BY query_name
           ORDER BY round(skew, 6) DESC, round(average, 6) DESC, test_id, function_full NULLS FIRST
       ))::INT AS skew_rank,
       test_id, function_full, average, skew,
       list_position(per_iteration, list_max(per_iteration)) AS peak_iteration
FROM cpu
WHERE round(skew, 6) > 0 AND round(average, 6) > 0.05
QUALIFY skew_rank <= 20
