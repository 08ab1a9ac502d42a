WITH {{ tree }},
lines AS (
    FROM good_lines SEMI JOIN (FROM reports WHERE status = 'ok') USING (file_path)
    WHERE NOT is_flat
),
{{ sums }}
SELECT query_name, test_id, iteration, * EXCLUDE (query_name, test_id, iteration) FROM sums
