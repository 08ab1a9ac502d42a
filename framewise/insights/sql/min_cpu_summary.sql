WITH {{ archive_series }}, {{ measured_lines }},
lines AS (FROM measured WHERE cpu_time > 0.05),
{{ statistics }}
SELECT query_name, test_id, function_full, per_iteration AS cpu_times, average, skew,
       (SELECT coalesce(sum(cpu_time), 0) FROM measured m
        WHERE (m.query_name, m.test_id) = (cpu.query_name, cpu.test_id) AND cpu_time <= 0.05
          AND m.function_full IS NOT DISTINCT FROM cpu.function_full) AS dropped_cpu_time
FROM cpu
