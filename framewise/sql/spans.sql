marked AS (
    SELECT run_name, frame_domain, frame,
           min(marked_at) FILTER (mark_kind = 'begin') AS began_at,
           max(marked_at) FILTER (mark_kind = 'end') AS ended_at
    FROM frame_marks
    WHERE marked_at IS NOT NULL AND mark_kind IN ('begin', 'end')
    GROUP BY ALL
),
spans AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(began_at)) / 1e6 AS elapsed
    FROM marked
    WHERE ended_at > began_at
)
