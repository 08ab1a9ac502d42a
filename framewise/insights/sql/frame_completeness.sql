WITH {{ runs }}, {{ spans }},
seen AS (
    SELECT run_name, n_iterations, range(1, n_iterations + 1)::INT[] AS wanted,
           array(SELECT DISTINCT frame FROM raw_samples s
                 WHERE (s.run_name, s.frame_domain) = (r.run_name, r.query_name)
                   AND frame IS NOT NULL) AS sampled,
           array(SELECT frame FROM marked m
                 WHERE (m.run_name, m.frame_domain) = (r.run_name, r.query_name)
                   AND began_at IS NOT NULL AND ended_at IS NOT NULL) AS closed
    FROM runs r
)
SELECT run_name, n_iterations,
       [i FOR i IN wanted IF NOT list_contains(sampled, i)] AS unsampled,
       list_sort([i FOR i IN sampled IF NOT list_contains(wanted, i)]) AS unplanned,
       [i FOR i IN wanted IF NOT list_contains(closed, i)] AS unclosed,
       len(unsampled) + len(unclosed) = 0 AS is_complete
FROM seen
