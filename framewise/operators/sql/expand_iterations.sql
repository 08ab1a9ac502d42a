WITH {{ runs }}
SELECT run_name, query_name, test_id, iteration, report_path FROM planned
