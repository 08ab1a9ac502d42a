WITH {{ tree }}, {{ tree_lines }}, {{ statistics }}
SELECT query_name, test_id,
       (row_number() OVER (
           PARTITION BY query_name, test_id ORDER BY function_full NULLS FIRST
       ))::INT AS row_no,
       function_full, 1 + 6 * (n_iterations + 2) AS n_columns,
       average AS avg_cpu_time, skew AS skew_cpu_time
FROM cpu
QUALIFY row_no <= 20
