measured AS (
    SELECT run_name, frame_domain, frame, thread_id, sampled_at, received_at, module_name,
           function_full,
           if(isfinite(COLUMNS('^(cpu_time|t_.*)$')), COLUMNS('^(cpu_time|t_.*)$'), 0) AS '\0'
    FROM raw_samples
)
