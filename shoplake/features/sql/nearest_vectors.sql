WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64
        AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x != 0]) > 0
), means AS (
    SELECT label AS query_label, list(mean ORDER BY dimension) AS query
    FROM (
        SELECT label, dimension, avg(vector[dimension]) AS mean
        FROM usable, generate_series(1, 64) dimensions(dimension)
        WHERE label IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY label
    HAVING bool_or(mean != 0)
)
SELECT
    query_label,
    row_number() OVER (PARTITION BY query_label ORDER BY round(similarity, 9) DESC, vec_id)::INT
        AS place,
    vec_id,
    similarity
FROM (SELECT *, list_cosine_similarity(query, vector) AS similarity FROM means, usable)
QUALIFY place <= 10
