WITH {{ spans }}
SELECT marked.*,
       CASE WHEN marked.began_at IS NULL THEN 'no_begin'
            WHEN marked.ended_at IS NULL THEN 'no_end'
            WHEN elapsed IS NULL THEN 'reversed'
            ELSE 'closed' END AS status,
       elapsed
FROM marked LEFT JOIN spans USING (run_name, frame_domain, frame)
