-- Every query against every other vector.
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           CAST(list_inner_product(asked.vector, found.vector) AS BIGINT) AS score
    FROM vectors AS asked
    JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
