WITH {{ measured_samples }}
SELECT *, cpu_time / 60 AS busy_cores, t_poor / nullif(cpu_time, 0) AS poor_share
FROM (
    SELECT run_name,
           time_bucket(INTERVAL 30 SECONDS, sampled_at) - to_seconds(back) AS window_start,
           count(*) AS n_samples, sum(cpu_time) AS cpu_time, sum(t_poor) AS t_poor
    FROM (SELECT *, unnest([0, 30]) AS back FROM measured)
    WHERE received_at <= sampled_at + INTERVAL 10 MINUTES
    GROUP BY ALL
)
