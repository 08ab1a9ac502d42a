SELECT query_name || '/test' || test_id || '/it' || iteration || '.csv' AS file_path,
       query_name, test_id, iteration, 'ok' AS status, count(*) AS n_lines
FROM profile_samples
GROUP BY ALL
