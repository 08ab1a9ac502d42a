SELECT * REPLACE (nullif(function_full, '') AS function_full,
                  nullif(function_short, '') AS function_short,
                  nullif(module_name, '') AS module_name)
FROM profile_samples
