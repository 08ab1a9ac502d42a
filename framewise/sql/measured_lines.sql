measured AS (
    SELECT query_name, test_id, iteration, function_full, function_short, module_name,
           if(isfinite(COLUMNS('^(cpu_time|t_.*)$')), COLUMNS('^(cpu_time|t_.*)$'), 0) AS '\0'
    FROM profile_samples
)
