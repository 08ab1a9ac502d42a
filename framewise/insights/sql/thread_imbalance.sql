WITH {{ measured_samples }},
threads AS (
    SELECT run_name, frame_domain, frame, thread_id, sum(cpu_time) AS cost
    FROM measured
    WHERE frame_domain IS NOT NULL AND frame IS NOT NULL AND thread_id IS NOT NULL
    GROUP BY ALL
)
SELECT run_name, frame_domain, frame, count(*) AS n_threads, sum(cost) AS cpu_time,
       first(thread_id ORDER BY round(cost, 6) DESC, thread_id) AS busiest_thread,
       max(cost) / nullif(avg(cost), 0) AS imbalance
FROM threads
GROUP BY ALL
