WITH {{ tree }}
SELECT file_path, query_name, test_id, is_flat, iteration, role
FROM tree_files
