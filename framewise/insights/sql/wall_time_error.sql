WITH {{ spans }}, {{ measured_samples }}
SELECT run_name, frame_domain, frame, count(cpu_time) AS n_samples, elapsed AS measured_time,
       coalesce(sum(t_poor / 2 + t_ok / 6 + t_ideal / 10 + t_over / 20), 0) AS wall_time,
       wall_time / elapsed AS ratio
FROM spans LEFT JOIN measured USING (run_name, frame_domain, frame)
GROUP BY run_name, frame_domain, frame, elapsed
