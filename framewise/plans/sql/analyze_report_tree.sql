WITH {{ tree }}, {{ tree_lines }}, {{ statistics }}
SELECT * EXCLUDE (n_iterations) FROM statistics WHERE metric <> 'wall_time'
