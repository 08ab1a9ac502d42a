WITH {{ tree }}
SELECT * EXCLUDE (file_path, is_flat)
FROM good_lines SEMI JOIN (FROM reports WHERE status = 'ok') USING (file_path)
WHERE NOT is_flat
