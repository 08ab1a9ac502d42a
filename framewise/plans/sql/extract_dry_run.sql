WITH {{ runs }}, {{ extracted_lines }}
SELECT run_name, query_name, test_id, iteration, report_path,
       run_name NOT IN (SELECT run_name FROM series) AS collides
FROM planned
WHERE contains(run_name, '2021_8_19')
