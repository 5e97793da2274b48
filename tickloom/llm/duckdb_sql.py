"""Brute-force DuckDB reference queries for the corpus jobs with exact results. Words are compared as strings."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, max([floor(64 * x::DOUBLE) FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), padded AS (
    SELECT vec_id, list_resize(vector, greatest(max(len(vector)) OVER (), 1), 0) AS vector FROM vectors
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM padded AS query JOIN padded AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

BIGRAM_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, list_distinct([
        array_to_string(words[place:place + 1], ' ')
        FOR place IN range(1, greatest(len(words), 2)) IF len(words) > 0
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), members AS MATERIALIZED (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM texts
), links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id AND 100 * least(one.size, other.size) >= 80 * greatest(one.size, other.size)
    GROUP BY one.row_no, one.doc_id, one.size, other.row_no, other.doc_id, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other_id = source
), components AS (
    SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts LEFT JOIN components USING (doc_id)
"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
), items AS MATERIALIZED (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT DISTINCT item_id, unnest([
        array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items
), text_windows AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM items)
), hit_words AS (
    SELECT row_no, item_id, unnest(range(start, start + width)) AS place
    FROM text_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hit_words
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""

_EMBEDDING_IS_FINITE = "len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"
_FIXED_POINT_VECTOR = "[floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding]"


def _nearest_centroids(codebooks: str) -> str:
    return f"""
    SELECT row_no, part, entry, sum((c.x - b.x) * (c.x - b.x)) AS distance
    FROM components AS c JOIN {codebooks} AS b USING (part, place)
    GROUP BY row_no, part, entry
    QUALIFY row_number() OVER (PARTITION BY row_no, part ORDER BY distance, entry) = 1
    """


def _update_centroids(codebooks: str) -> str:
    return f"""
    SELECT part, entry, place, coalesce(floor(sum(c.x) / count(c.x))::BIGINT, b.x) AS x
    FROM {codebooks} AS b
    LEFT JOIN (FROM components JOIN ({_nearest_centroids(codebooks)}) USING (row_no, part)) AS c
        USING (part, entry, place)
    GROUP BY part, entry, place, b.x
    """


PRODUCT_CODES = f"""
WITH vectors AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY vec_id NULLS LAST, vector) - 1 AS row_no,
        greatest((max(len(vector)) OVER () + 15) // 16, 1) AS part_width
    FROM (SELECT vec_id, "label", {_FIXED_POINT_VECTOR} AS vector FROM embeddings WHERE {_EMBEDDING_IS_FINITE})
), components AS MATERIALIZED (
    SELECT row_no, place // part_width AS part, place, coalesce(vector[place + 1], 0) AS x
    FROM (SELECT *, unnest(range(16 * part_width)) AS place FROM vectors)
), seeds AS MATERIALIZED (
    SELECT part, row_no AS entry, place, x FROM components WHERE row_no < 64
), moved_once AS MATERIALIZED ({_update_centroids("seeds")}),
moved_twice AS MATERIALIZED ({_update_centroids("moved_once")}),
codes AS (
    SELECT row_no, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({_nearest_centroids("moved_twice")})
    GROUP BY row_no
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY "label"))::BIGINT AS label_error,
    (SELECT sha256(string_agg(x::VARCHAR, ',' ORDER BY part, entry, place)) FROM moved_twice) AS codebooks_sha256
FROM vectors JOIN codes USING (row_no)
"""


def hard_negatives_sql(embeddings_query: str) -> str:
    return f"""
    WITH vectors AS (
        SELECT vec_id, "label", {_FIXED_POINT_VECTOR} AS vector FROM ({embeddings_query})
        WHERE vec_id IS NOT NULL AND "label" IS NOT NULL AND {_EMBEDDING_IS_FINITE}
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY vector DESC, "label" DESC) = 1
    ), padded AS (
        SELECT * REPLACE (list_resize(vector, greatest(max(len(vector)) OVER (), 1), 0)::DOUBLE[] AS vector)
        FROM vectors
    ), scores AS MATERIALIZED (
        SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor."label" = other."label" AS same_label,
            list_dot_product(anchor.vector, other.vector)::BIGINT AS score
        FROM padded AS anchor JOIN padded AS other ON anchor.vec_id <> other.vec_id
        WHERE anchor.vec_id % 100 = 0
    ), positives AS (
        FROM scores WHERE same_label QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
    )
    SELECT anchor_id, p.vec_id AS positive_id,
        (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
        n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
    FROM positives AS p JOIN scores AS n USING (anchor_id)
    WHERE NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
    QUALIFY rank <= 5
    """


HARD_NEGATIVES = hard_negatives_sql("FROM embeddings")
