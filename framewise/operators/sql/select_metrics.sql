SELECT * EXCLUDE (function_short, module_name) FROM profile_samples
