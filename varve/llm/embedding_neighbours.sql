WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
        AND list_bool_or([value <> 0 FOR value IN embedding])
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_inner_product(asked.vector, offered.vector) AS score
    FROM usable asked JOIN usable offered ON len(asked.vector) = len(offered.vector) AND asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
QUALIFY rank <= 20
