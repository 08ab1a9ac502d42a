SELECT * FROM profile_samples WHERE isfinite(cpu_time) AND cpu_time > 0.05
