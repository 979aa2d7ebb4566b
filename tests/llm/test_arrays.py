"""Test array and span expressions against pure Python reference implementations."""

import random
import re
from itertools import accumulate, groupby

from tests.support import evaluate
from tripflow.llm import arrays


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    lists = [
        list(range(1, length + 1)) for length in (0, 1, 2, 3, 4, 5, 8, 9, 1024, 1025)
    ]
    totals = evaluate(
        spark, "array<int>", lists, lambda v: arrays.prefix_scan(v, lambda a, b: a + b)
    )
    assert totals == [list(accumulate(values)) for values in lists]


def test_merged_spans_cover_the_same_positions(spark):
    rng = random.Random(1)
    cases = [
        [
            (start, start + rng.randint(1, 9))
            for start in rng.choices(range(40), k=count)
        ]
        for count in [0, 1, 2, 3, 5, 8] * 10
    ]

    def reference_merge(spans):
        covered = sorted(
            {position for start, end in spans for position in range(start, end)}
        )
        runs = (
            list(run)
            for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
        )
        return [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]

    assert evaluate(spark, arrays.SPAN_ARRAY_TYPE, cases, arrays.merge_spans) == list(
        map(reference_merge, cases)
    )


def test_match_and_replace_spans_use_code_point_offsets(spark):
    texts = ["", "none", "1", "🚕12é345\n6", "7 " * 5000]
    actual = evaluate(
        spark, "string", texts, lambda text: arrays.match_spans(text, "[0-9]+")
    )
    assert [[tuple(match.values()) for match in matches] for matches in actual] == [
        [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]

    def mask_digits(text):
        return arrays.replace_spans(text, arrays.match_spans(text, "[0-9]+"), "#")

    expected = [re.sub("[0-9]+", "#", text) for text in texts]
    assert evaluate(spark, "string", [*texts, None], mask_digits) == [*expected, None]
