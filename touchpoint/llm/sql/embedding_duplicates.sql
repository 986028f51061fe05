WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id,
        CASE WHEN vec_id IS NOT NULL
            AND list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
            AND list_bool_or([part <> 0 FOR part IN embedding])
        THEN embedding::DOUBLE[] END AS usable
    FROM embeddings
), links AS MATERIALIZED (
    SELECT one.row_id, one.vec_id, other.vec_id AS partner
    FROM vectors AS one JOIN vectors AS other ON one.row_id <> other.row_id
    WHERE CASE WHEN len(one.usable) = len(other.usable)
        THEN list_cosine_similarity(one.usable, other.usable) >= 0.95 END
), reached AS (
    SELECT vec_id, vec_id AS reached_id FROM vectors
    UNION
    SELECT links.vec_id, reached_id
    FROM links JOIN reached ON links.partner = reached.vec_id AND reached_id < links.vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id,
    vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors
LEFT JOIN (SELECT row_id, count(*) AS n_links FROM links GROUP BY row_id) USING (row_id)
LEFT JOIN (SELECT vec_id, min(reached_id) AS component_id FROM reached GROUP BY vec_id) USING (vec_id)
