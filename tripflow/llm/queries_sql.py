"""DuckDB equivalents of the corpus queries whose results can be fully expressed in SQL."""

_WORDS_EXPR = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
), [])"""

CONTAMINATION_REPORT = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item_id, unnest([words[n + 1:n + size] FOR n IN range(len(words) - size + 1)]) AS run
        FROM items WHERE size > 0
    ),
    runs AS (
        SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
            unnest([words[n + 1:n + size] FOR n IN range(len(words) - size + 1)]) AS run
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM texts)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS words_hit, list(DISTINCT item_id::varchar) AS ids
        FROM (SELECT *, unnest(range(start, start + size)) AS place FROM runs NATURAL JOIN windows)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
        coalesce(list_count(ids), 0) AS n_items,
        sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""
