"""DuckDB reference queries for some of the corpus jobs. They read from the ``documents`` view."""

#: Splits each document into words, lowercasing ASCII letters only.
_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

#: Expected result of ``jobs.near_duplicates``, using the exact similarity of all document pairs that share a shingle.
NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]
    ) AS shingles
    FROM ({_WORDS_SQL})
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

#: Baseline columns of ``jobs.language_model_scores``. Requires a ``held_out`` view of ids to exclude from training.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM ({_WORDS_SQL})),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""
