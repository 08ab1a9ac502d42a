WITH {{ archive_lines }}, {{ statistics }},
pairs AS (
    SELECT query_name, test_id, min(test_id) OVER (PARTITION BY query_name) AS baseline_test_id
    FROM series
    QUALIFY test_id > baseline_test_id
),
sides AS (
    SELECT query_name, p.test_id, function_full, baseline_test_id,
           max(average) FILTER (cpu.test_id = p.test_id) AS later,
           max(average) FILTER (cpu.test_id = baseline_test_id) AS earlier
    FROM pairs p JOIN cpu USING (query_name)
    WHERE cpu.test_id IN (p.test_id, baseline_test_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (later, earlier), coalesce(later, 0) AS avg_cpu_time,
       coalesce(earlier, 0) AS baseline_cpu_time,
       if(abs(avg_cpu_time - baseline_cpu_time) <= 1e-9, 0, avg_cpu_time - baseline_cpu_time)
           AS delta,
       avg_cpu_time / nullif(baseline_cpu_time, 0) AS ratio,
       CASE WHEN earlier IS NULL THEN 'new' WHEN later IS NULL THEN 'gone' ELSE 'both' END
           AS presence
FROM sides
