SELECT * FROM profiler_runs WHERE contains(run_name, '2021_8_19')
