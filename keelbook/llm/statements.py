"""Reference DuckDB queries for the jobs expressible in SQL, written to be easy to verify.

The queries read the views `documents`, `benchmark` and `embeddings`. They assume that `doc_id` and
`vec_id` are unique and that all vectors have the same dimension.
"""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, array_to_string(words[place:place + 12], ' ') AS wording
    FROM texts, unnest(range(1, len(words) - 11)) AS starts(place)
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY wording)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

DECONTAMINATION = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), phrases AS (
    SELECT id AS item_id, least(len(words), 13) AS size, words[place:place + 12] AS wording
    FROM split, unnest(range(1, greatest(len(words) - 11, 2))) AS starts(place)
    WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, place, words[place:place + size - 1] AS wording
    FROM split, (SELECT DISTINCT size FROM phrases),
        unnest(range(1, len(words) - size + 2)) AS starts(place)
    WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM runs JOIN phrases USING (wording)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
"""

_NEAREST_CENTROIDS_SQL = """
    SELECT vec_id, label, part, entry, sum((x - y) * (x - y)) AS distance
    FROM components JOIN {books} USING (part, place) GROUP BY vec_id, label, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""

_UPDATE_CENTROIDS_SQL = f"""
    SELECT part, entry, place, coalesce(mean, y) AS y FROM {{books}} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM ({_NEAREST_CENTROIDS_SQL}) JOIN components USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
"""

VECTOR_COMPRESSION = f"""
WITH kept AS (
    SELECT vec_id, label, embedding, row_number() OVER (ORDER BY vec_id) - 1 AS row_no
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, label, row_no, place, place // (len(embedding) // 16) AS part,
        floor(256 * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM kept, unnest(range(len(embedding))) AS places(place)
), first_books AS MATERIALIZED (
    SELECT part, row_no AS entry, place, x AS y FROM components WHERE row_no < 64
), second_books AS MATERIALIZED ({_UPDATE_CENTROIDS_SQL.format(books="first_books")}
), final_books AS MATERIALIZED ({_UPDATE_CENTROIDS_SQL.format(books="second_books")}
), coded AS (
    SELECT vec_id, label, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM ({_NEAREST_CENTROIDS_SQL.format(books="final_books")}) GROUP BY vec_id, label
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y::VARCHAR, ',' ORDER BY part, entry, place)) FROM final_books)
        AS codebooks_sha256
FROM coded
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT doc_id, lang, source, unnest(terms) AS term FROM texts
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(doc_id)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), overall AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang) q
    FROM counts GROUP BY lang, term
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 10
"""
