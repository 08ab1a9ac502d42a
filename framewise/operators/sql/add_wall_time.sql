WITH {{ archive_lines }}, {{ sums }}
SELECT * FROM sums
