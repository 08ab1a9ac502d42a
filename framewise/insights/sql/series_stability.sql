WITH {{ series_totals }},
spread AS (SELECT *, list_stddev_samp(per_iteration) / nullif(average, 0) AS ratio FROM cpu)
SELECT query_name, test_id, per_iteration AS totals, average AS avg_total, skew,
       if(ratio < 1e-9, 0, ratio) AS variation,
       if(ratio IS NULL, NULL, greatest(ceil(round((1.96 * ratio / 0.05) ** 2, 6)), 2))::BIGINT
           AS iterations_needed
FROM spread
