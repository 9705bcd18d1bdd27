-- Every fiftieth embedding multiplied with every other one, in whole 256ths.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id,
           CAST(list_inner_product(queries.vector, vectors.vector) AS BIGINT) AS score
    FROM vectors AS queries JOIN vectors ON vectors.vec_id <> queries.vec_id
    WHERE queries.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
