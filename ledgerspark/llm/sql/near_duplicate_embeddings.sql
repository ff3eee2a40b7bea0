WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), comparable AS MATERIALIZED (
    FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other
    FROM comparable a JOIN comparable b USING (label)
    WHERE a.row_no != b.row_no
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reached AS (
    SELECT row_no, vec_id FROM numbered
    UNION
    SELECT other, vec_id FROM reached JOIN links ON row_no = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = row_no) AS n_links, component_id,
       coalesce(vec_id = component_id, false) AS kept
FROM numbered JOIN (SELECT row_no, min(vec_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
