WITH {{ runs }}
SELECT run_name, iteration, * EXCLUDE (run_name, iteration, frame_domain, frame, modified_at)
FROM framed
