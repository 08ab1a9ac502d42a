WITH {{ tree }}
SELECT * EXCLUDE (file_path, is_flat)
FROM good_lines
