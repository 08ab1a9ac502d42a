WITH {{ runs }}
SELECT run_name, query_name, test_id, n_iterations, usable,
       if(usable, count(*) OVER series, NULL) AS n_series_runs,
       if(usable, row_number() OVER (series ORDER BY modified_at DESC, run_name DESC) = 1, NULL)
           AS is_latest
FROM directories
WINDOW series AS (PARTITION BY usable, query_name, test_id)
