exports AS (
    SELECT *, coalesce([e FOR e IN entries IF e IS NOT NULL], []) AS real_entries,
           coalesce(list_sum([e.cpu_time FOR e IN entries IF isfinite(e.cpu_time)]), 0) AS cost
    FROM (SELECT DISTINCT ON (export_id) * FROM report_reexports)
),
winners AS (
    SELECT *, count(*) OVER report AS n_versions
    FROM exports
    WINDOW report AS (PARTITION BY query_name, test_id, iteration)
    QUALIFY row_number() OVER (report ORDER BY exported_at DESC, export_id DESC) = 1
),
merged AS (
    SELECT * FROM profile_samples ANTI JOIN winners USING (query_name, test_id, iteration)
    UNION ALL BY NAME
    SELECT query_name, test_id, iteration, export_id, unnest(real_entries, recursive := true)
    FROM winners
)
