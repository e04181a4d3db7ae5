"""Brute-force reference implementations of the similarity queries in DuckDB SQL. Suitable for small tables only."""

_REACHABILITY_CTE = """
    reached(id, other) AS (
        SELECT id, id FROM items
        UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id),
    classes AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_CLUSTERS = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    items AS (
        SELECT id, list_distinct([
            array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
        FROM worded),
    held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
    links AS (
        SELECT a.id, b.id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    {_REACHABILITY_CTE}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
    FROM items JOIN classes USING (id)
"""

EMBEDDING_CLUSTERS = f"""
    WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
    sound AS MATERIALIZED (
        FROM items
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0),
    links AS (
        SELECT a.id, b.id AS other FROM sound a JOIN sound b ON a.id <> b.id
        WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END),
    {_REACHABILITY_CTE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = classes.id) AS n_links,
           component_id, id = component_id AS kept
    FROM classes
"""
