"""Independent DuckDB SQL reference implementations of selected corpus jobs."""

_WORDS_CTE = r"""
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""
_DOCUMENT_WINDOW = "PARTITION BY doc_id ORDER BY place"

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)"""

REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_CTE},
passages AS (
    SELECT *, list(word) OVER ({_DOCUMENT_WINDOW} ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words),
repeats AS (
    SELECT doc_id, place, word,
        len(passage) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM passages),
marked AS (SELECT *, bool_or(repeated) OVER ({_DOCUMENT_WINDOW} ROWS 12 PRECEDING) AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

LANGUAGE_MODEL_SCORES_SQL = f"""
WITH {_WORDS_CTE},
grams AS (
    SELECT *, lag(word) OVER ({_DOCUMENT_WINDOW}) AS before, lag(word, 2) OVER ({_DOCUMENT_WINDOW}) AS earlier
    FROM words),
counts AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) + 1 AS everything,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS one,
        count(before) OVER (PARTITION BY before, word)
            - count(before) OVER (PARTITION BY before, word, doc_id) AS two,
        count(earlier) OVER (PARTITION BY earlier, before, word)
            - count(earlier) OVER (PARTITION BY earlier, before, word, doc_id) AS three
    FROM grams),
scores AS (
    SELECT doc_id, one, least(place, 3) - sign(one) - sign(two) - sign(three) AS backoffs,
        CASE WHEN three > 0 THEN three / lag(two) OVER ({_DOCUMENT_WINDOW})
            WHEN two > 0 THEN two / lag(one) OVER ({_DOCUMENT_WINDOW})
            ELSE greatest(one, 1) / everything END AS ratio
    FROM counts)
SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (backoffs = 0) AS n_full,
    count(*) FILTER (one = 0) AS n_unknown,
    coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM (SELECT doc_id FROM documents) LEFT JOIN scores USING (doc_id) GROUP BY doc_id"""
