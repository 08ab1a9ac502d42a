{{ archive_series }},
{{ measured_lines }},
lines AS (SELECT * REPLACE ('all' AS function_full) FROM measured),
{{ statistics }}
