WITH {{ archive_lines }}, {{ sums }}
SELECT * EXCLUDE (wall_time) FROM sums
