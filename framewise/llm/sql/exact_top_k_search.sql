WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings
    WHERE len(vector) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, d.vec_id,
           coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(q.vector, d.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
