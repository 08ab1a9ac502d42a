tree_paths AS (
    SELECT *, string_split(file_path, '/') AS parts,
           NOT (len(parts) > 2 AND regexp_full_match(parts[2], 'test[0-9]+')) AS is_flat,
           array_to_string(parts[if(is_flat, 2, 3):], '/') AS below_series
    FROM report_files
),
tree_files AS (
    SELECT file_path, modified_at, file_text, is_flat, below_series, parts[1] AS query_name,
           if(is_flat, 0, try_cast(parts[2][5:] AS BIGINT)) AS test_id,
           try_cast(regexp_extract(below_series, '^it([0-9]+)\.csv$', 1) AS INT) AS iteration,
           CASE WHEN contains(below_series, '/') THEN 'output'
                WHEN iteration IS NULL THEN 'stray'
                ELSE 'report' END AS role
    FROM tree_paths
    WHERE regexp_full_match(below_series, '(result\.csv/)?[^/]+') AND test_id IS NOT NULL
),
text_lines AS (
    SELECT file_path, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT file_path,
               [t FOR t IN regexp_split_to_array(file_text, '\r?\n') IF trim(t, ' ') <> ''] AS texts
        FROM tree_files
        WHERE role = 'report'
    )
),
split_lines AS (
    SELECT file_path, line_no,
           [if(regexp_full_match(f, '"([^"\\]|\\.)*"'),
               regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)
            FOR f IN regexp_extract_all(text || chr(10), '("(?:[^"\\]|\\.)*"|.*?)(\|\|\||\n)', 1)
           ] AS fields
    FROM text_lines
),
headers AS (
    SELECT tree_files.*, fields AS header,
           [name FOR name IN [
               'CPU Time', 'CPU Time:Effective Time:Ideal', 'CPU Time:Effective Time:Idle',
               'CPU Time:Effective Time:Ok', 'CPU Time:Effective Time:Over',
               'CPU Time:Effective Time:Poor', 'Function (Full)'
           ] IF NOT coalesce(list_contains(fields, name), false)] AS missing_columns,
           len(missing_columns) = 0 AND list_unique(fields) = len(fields) AS good_header
    FROM tree_files LEFT JOIN (FROM split_lines WHERE line_no = 1) USING (file_path)
    WHERE role = 'report'
),
data_lines AS (
    SELECT file_path, query_name, test_id, iteration, is_flat, header, good_header, fields,
           [fields[list_position(header, 'CPU Time' || suffix)] FOR suffix IN [
               '', ':Effective Time:Idle', ':Effective Time:Poor', ':Effective Time:Ok',
               ':Effective Time:Ideal', ':Effective Time:Over'
           ]] AS metrics
    FROM headers JOIN split_lines USING (file_path)
    WHERE line_no > 1
),
good_lines AS (
    SELECT file_path, is_flat, query_name, test_id, iteration,
           nullif(fields[list_position(header, 'Function (Full)')], '') AS function_full,
           nullif(fields[list_position(header, 'Function')], '') AS function_short,
           nullif(fields[list_position(header, 'Module')], '') AS module_name,
           try_cast(metrics[1] AS DOUBLE) AS cpu_time, try_cast(metrics[2] AS DOUBLE) AS t_idle,
           try_cast(metrics[3] AS DOUBLE) AS t_poor, try_cast(metrics[4] AS DOUBLE) AS t_ok,
           try_cast(metrics[5] AS DOUBLE) AS t_ideal, try_cast(metrics[6] AS DOUBLE) AS t_over
    FROM data_lines
    WHERE good_header AND len(fields) = len(header) AND list_bool_and(
        [regexp_full_match(m, '|NaN|-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') FOR m IN metrics]
    )
),
checked AS (
    SELECT *,
           (SELECT count(*) FROM data_lines d WHERE d.file_path = h.file_path) AS n_lines,
           (SELECT count(*) FROM good_lines g WHERE g.file_path = h.file_path) AS n_good_lines
    FROM headers h
),
reports AS (
    SELECT *, CASE WHEN header IS NULL THEN 'empty'
                   WHEN NOT good_header THEN 'bad_header'
                   WHEN n_good_lines < n_lines THEN 'bad_lines'
                   ELSE 'ok' END AS status
    FROM checked
)
