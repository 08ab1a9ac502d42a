WITH {{ exports }}, {{ archive_series }}
SELECT export_id, query_name, test_id, iteration, exports.cost AS cpu_time,
       series.cost AS usual_cpu_time, cpu_time / usual_cpu_time AS ratio
FROM exports JOIN series USING (query_name, test_id)
WHERE usual_cpu_time > 0 AND cpu_time > 1.5 * usual_cpu_time + 1e-9
