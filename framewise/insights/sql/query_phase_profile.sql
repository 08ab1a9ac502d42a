WITH {{ spans }}, {{ measured_samples }},
costs AS (
    SELECT frame_domain, function_full,
           1 + 10 * (epoch_us(sampled_at) - epoch_us(began_at))
               // (epoch_us(ended_at) - epoch_us(began_at)) AS phase,
           count(*) AS n, sum(cpu_time) AS cost
    FROM measured JOIN spans USING (run_name, frame_domain, frame)
    WHERE began_at <= sampled_at AND sampled_at < ended_at
    GROUP BY ALL
),
phases AS (
    SELECT *, unnest(range(1, 11))::INT AS phase
    FROM (SELECT frame_domain, sum(elapsed) / 10 AS seconds FROM spans GROUP BY ALL)
)
SELECT frame_domain, phase, coalesce(sum(n), 0)::BIGINT AS n_samples,
       coalesce(sum(cost), 0) AS cpu_time, cpu_time / seconds AS busy_cores,
       first(function_full ORDER BY round(cost, 6) DESC, function_full)
           FILTER (function_full IS NOT NULL) AS top_function
FROM phases LEFT JOIN costs USING (frame_domain, phase)
GROUP BY frame_domain, phase, seconds
