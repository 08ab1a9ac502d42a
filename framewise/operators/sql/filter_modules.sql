SELECT * FROM raw_samples WHERE module_name IN ('[Compiled Java code]', '[Dynamic code]')
