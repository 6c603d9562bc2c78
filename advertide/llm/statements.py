"""Reference DuckDB SQL queries that define the output of three reports over views of the tables."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), placed AS (
    SELECT kind, id, len(words) AS n_words,
           unnest(list_transform(words, lambda w, i: {'place': i, 'ten': words[i : i + 9]}),
                  max_depth := 2)
    FROM texts
), wanted AS (
    SELECT id AS item_id, ten AS phrase FROM placed
    WHERE kind = 'item' AND len(ten) = least(n_words, 10)
), hit_words AS (
    SELECT id, item_id, unnest(range(place, place + len(phrase))) AS word
    FROM placed JOIN wanted ON ten[1] = phrase[1] AND ten[1 : len(phrase)] = phrase
    WHERE kind = 'document' AND len(phrase) < 10
    UNION ALL
    SELECT id, item_id, unnest(range(place, place + 10))
    FROM placed JOIN wanted ON ten = phrase
    WHERE kind = 'document' AND len(phrase) = 10
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE kind = 'document'
"""

MAXIMAL_CHATS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), placed AS (
    SELECT *, sha256(sha256(role) || text) AS digest,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, digest) AS place
    FROM turns
), wholes AS (
    SELECT content, min(conv_id) AS kept_id, count(*) AS n_copies
    FROM (SELECT conv_id, string_agg(digest, '' ORDER BY place) AS content FROM placed GROUP BY 1)
    GROUP BY content
)
SELECT conv_id, greatest(turn // 2048, 0) AS part, count(*)::INTEGER AS n_turns, n_copies,
       string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
                  ORDER BY place) AS text,
       sum(if(role = 'assistant', length(text || '<|im_end|>'), 0))::BIGINT AS n_trained
FROM placed JOIN wholes ON conv_id IS NOT DISTINCT FROM kept_id
WHERE NOT EXISTS (
    SELECT 1 FROM wholes longer
    WHERE longer.content != wholes.content AND starts_with(longer.content, wholes.content))
GROUP BY conv_id, part, n_copies
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""
