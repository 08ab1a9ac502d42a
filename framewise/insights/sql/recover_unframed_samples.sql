WITH {{ spans }}, {{ measured_samples }},
lost AS (
    SELECT row_number() OVER () AS sample_no, run_name, sampled_at, cpu_time
    FROM measured
    WHERE frame_domain IS NULL OR frame IS NULL
),
assigned AS (
    SELECT lost.run_name, frame_domain, frame, cpu_time
    FROM lost LEFT JOIN spans
      ON lost.run_name = spans.run_name AND began_at <= sampled_at AND sampled_at < ended_at
    QUALIFY row_number() OVER (
        PARTITION BY sample_no ORDER BY began_at DESC, frame_domain, frame
    ) = 1
)
SELECT run_name, frame_domain, frame, count(*) AS n_samples, sum(cpu_time) AS cpu_time
FROM assigned
GROUP BY ALL
