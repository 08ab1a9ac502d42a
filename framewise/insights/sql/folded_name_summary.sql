WITH {{ archive_series }},
lines AS (
    SELECT function_full AS original_name,
           * REPLACE (regexp_replace(function_full, '/0x[0-9a-fA-F]+|\$[0-9]+', '', 'g')
                      AS function_full)
    FROM profile_samples
),
{{ statistics }}
SELECT query_name, test_id, function_full AS folded_name,
       (SELECT count(DISTINCT [original_name]) FROM lines l
        WHERE (l.query_name, l.test_id) = (cpu.query_name, cpu.test_id)
          AND l.function_full IS NOT DISTINCT FROM cpu.function_full) AS n_names,
       average, skew
FROM cpu
