WITH {{ archive_series }},
seen AS (
    SELECT query_name, test_id, function_full, list(DISTINCT iteration) AS iterations
    FROM profile_samples
    GROUP BY ALL
),
marked AS (
    SELECT *, array_to_string([if(list_contains(iterations, i), '1', '0')
                               FOR i IN range(1, n_iterations + 1)], '') AS presence
    FROM seen JOIN series USING (query_name, test_id)
)
SELECT query_name, test_id, function_full, presence, len(iterations)::INT AS n_present,
       list_min(iterations) AS first_iteration, list_max(iterations) AS last_iteration,
       list_max([len(gap) FOR gap IN string_split(presence, '1')])::INT AS longest_gap
FROM marked
WHERE n_present < n_iterations
