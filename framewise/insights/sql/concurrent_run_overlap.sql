WITH {{ spans }},
stretches AS (
    SELECT moment, epoch_us(lead(moment) OVER (ORDER BY moment)) - epoch_us(moment) AS micros
    FROM (SELECT began_at AS moment FROM spans UNION SELECT ended_at FROM spans)
),
busy AS (
    SELECT *, count(DISTINCT run_name) OVER (PARTITION BY moment) - 1 AS n_others
    FROM spans JOIN stretches ON began_at <= moment AND moment < ended_at
)
SELECT run_name, frame_domain, frame, elapsed,
       sum(if(n_others > 0, micros, 0)) / 1e6 AS shared_time,
       max(n_others) AS peak_other_runs,
       sum(n_others * micros) / sum(micros) AS avg_other_runs
FROM busy
GROUP BY ALL
