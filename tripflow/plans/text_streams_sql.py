"""DuckDB SQL for the expected results of the text plans."""

from tripflow.plans.shared_sql import with_time_windows

_WORDS = """(
    SELECT received_at, date_trunc('second', received_at) AS batch_start,
        unnest(split(body, ' ')) AS word
    FROM text_lines
)"""

WORD_FREQUENCIES = r"""
    SELECT word, count(*) AS occurrences
    FROM (
        SELECT unnest(regexp_extract_all(lower(body), '[^-,.\pZ\t-\r\x85]+')) AS word
        FROM text_lines
    )
    GROUP BY word ORDER BY occurrences DESC
"""

RUNNING_WORD_COUNTS = (
    f"SELECT word, count(*) AS occurrences FROM {_WORDS} GROUP BY word"
)

WINDOWED_WORD_COUNTS = f"""
    SELECT window_start, window_end, word, count(*) AS occurrences
    FROM {with_time_windows(_WORDS, "received_at", 50, 30)} GROUP BY ALL
"""

EXPAND_TEXT_LINES = r"""
    SELECT received_at, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
    FROM (SELECT *, regexp_extract_all(body, '[^\pZ\t-\r\x85]+') AS words FROM text_lines)
"""

WINDOWED_WORDS = f"""
    SELECT window_start, window_end, received_at, word
    FROM {with_time_windows(_WORDS, "received_at", 30, 10)}
"""

TOP_HASHTAGS = f"""
    SELECT window_start, window_end,
        row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, lower(word)) AS place,
        lower(word) AS tag, count(*) AS occurrences
    FROM {with_time_windows(_WORDS, "received_at", 20, 10)}
    WHERE word LIKE '#%' GROUP BY window_start, window_end, tag QUALIFY place <= 10
"""

TOP_KEYWORDS = rf"""
    SELECT batch_start,
        row_number() OVER (PARTITION BY batch_start ORDER BY count(*) DESC, keyword) AS place,
        keyword, count(*) AS occurrences
    FROM (
        SELECT *, regexp_replace(lower(word), '[-.,/#$%^&*()_+=~!"\t-\r]', '', 'g') AS keyword
        FROM {_WORDS} WHERE length(lower(word)) > 3
    )
    GROUP BY batch_start, keyword QUALIFY place <= 250
"""

BLOCKLIST_WORD_COUNTS = f"""
    SELECT batch_start, if(word IN ('a', 'b', 'c'), NULL, word) AS word, count(*) AS occurrences
    FROM {_WORDS} GROUP BY 1, 2
"""

REMAINDER_COUNTS_WITH_RESTART = r"""
    SELECT (10 + if(body LIKE '%-%', -1, 1) * trim(body)[-1]::int) % 10 AS remainder,
        count(*) AS numbers
    FROM text_lines WHERE regexp_full_match(body, ' *[+-]?\d+ *') GROUP BY remainder
"""

BATCH_NUMBER_SUMMARY = rf"""
    SELECT batch_start, count(*) AS numbers, max(word::bigint) AS largest,
        sum(word::hugeint * word::hugeint)::decimal(38,0) AS sum_of_squares
    FROM {_WORDS} WHERE regexp_full_match(word, '[+-]?\d{{1,12}}') GROUP BY batch_start
"""
