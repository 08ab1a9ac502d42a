WITH {{ exports }}
SELECT query_name, test_id, iteration, export_id, exported_at, n_versions,
       len(real_entries) AS n_lines, cost AS cpu_time
FROM winners
