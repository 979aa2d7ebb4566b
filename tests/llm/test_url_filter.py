"""Tests for URL filtering with listed and mined rules. All URLs are made up."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.llm.corpus import (
    SCHEMAS,
    assert_extra_columns_unchanged,
    assert_no_python_or_cartesian_nodes,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows, collect_rows, run_sql, table
from tripflow.llm import queries, url_filter

LABELLED_SCHEMA = "url string, unwanted boolean"


def reference_verdict(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def make_shop_urls(seed, count):
    """Yield labelled URLs, where only those with both ``free`` and ``bets`` are unwanted."""
    rng = random.Random(seed)
    for i in range(count):
        prefix = rng.choice(["free", "city", "old"])
        category = rng.choice(["bets", "books", "maps"])
        url = f"https://{prefix}-{category}.test/{rng.choice(['en', 'fr'])}/{seed}x{i}"
        yield url, (prefix, category) == ("free", "bets")


@pytest.fixture(scope="module")
def mined(spark):
    return url_filter.mine_rules(
        table(spark, LABELLED_SCHEMA, make_shop_urls(1, 900)), min_confidence=0.9
    )


def mine_rules_brute_force(examples):
    """Return all non-redundant rules of any length with support >= 10 and confidence >= 90%."""
    urls_by_token = defaultdict(set)
    for url, unwanted in examples:
        host, *path = url.split("/")[2:]
        tokens = {f"host:{word}" for word in re.split("[-.]", host)} | {
            f"path:{p}" for p in path
        }
        for token in tokens:
            urls_by_token[token].add((url, "block" if unwanted else "allow"))
    strong_rules = []
    candidates = [([token], urls) for token, urls in urls_by_token.items()]
    while candidates:
        itemset, urls = candidates.pop()
        ((verdict, support),) = Counter(v for _, v in urls).most_common(1) or [
            (None, 0)
        ]
        if support >= 10:
            candidates += [
                ([*itemset, t], urls & urls_by_token[t])
                for t in urls_by_token
                if t > itemset[-1]
            ]
            if support / len(urls) >= 0.9:
                strong_rules.append(
                    (set(itemset), verdict, support, support / len(urls))
                )
    return [
        (sorted(tokens), verdict, support, confidence)
        for tokens, verdict, support, confidence in strong_rules
        if not any(
            t < tokens and v == verdict and c >= confidence
            for t, v, _, c in strong_rules
        )
    ]


def test_mined_rules_match_brute_force(mined):
    assert_rows(mined.drop("anchor"), mine_rules_brute_force(make_shop_urls(1, 900)))
    assert_rows(
        mined.filter("verdict = 'block'").select("tokens"),
        [(["host:bets", "host:free"],)],
    )


@pytest.mark.parametrize("lengths", [[13], [2, 13]], ids=["long", "long_and_short"])
def test_mines_rules_from_individually_uninformative_tokens_in_long_urls(
    spark, lengths
):
    rng, examples = random.Random(3), []
    for i in range(64):
        a_bit, b_bit = i % 2, i // 2 % 2
        noise = "/".join(f"n{n}" for n in rng.sample(range(20), rng.choice(lengths)))
        url = f"http://shop.test/a{a_bit}/twin{a_bit}/b{b_bit}/{noise}/x{i}"
        examples.append((url, a_bit == b_bit))
    rules_df = url_filter.mine_rules(
        table(spark, LABELLED_SCHEMA, examples), min_confidence=0.9
    )
    expected = mine_rules_brute_force(examples)
    assert (["path:b0", "path:twin0"], "block", 16, 1.0) in expected
    assert_rows(rules_df.drop("anchor"), expected)
    assert rules_df.filter("NOT array_contains(tokens, anchor)").isEmpty()


@pytest.mark.parametrize("padding", [0, 8], ids=["short", "long"])
def test_mines_five_token_rule(spark, padding):
    rng, examples = random.Random(6), []
    for i, bits in enumerate([*product((0, 1), repeat=5)] * 10):
        segments = [f"{name}{bit}" for name, bit in zip("abcde", bits)] + [
            f"twin{bits[-1]}"
        ]
        segments += [f"n{n}" for n in rng.sample(range(100), padding)]
        examples.append((f"http://shop.test/{'/'.join(segments)}/x{i}", all(bits)))
    pages_df = table(spark, LABELLED_SCHEMA, examples)
    rules_df = url_filter.mine_rules(pages_df, min_confidence=0.9)
    expected = mine_rules_brute_force(examples)
    assert ([f"path:{name}1" for name in "abcde"], "block", 10, 1.0) in expected
    assert_rows(rules_df.drop("anchor"), expected)
    allowed_df = url_filter.drop_blocked(
        pages_df, url_filter.create_listed_rules(spark, []), rules_df
    )
    assert_rows(
        allowed_df, [(url, unwanted) for url, unwanted in examples if not unwanted]
    )


def test_held_out_urls_are_classified_by_token_combination(spark, mined):
    pages_df = table(spark, LABELLED_SCHEMA, make_shop_urls(2, 200))
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.create_listed_rules(spark, []), mined
    )
    assert set(collect_rows(classified_df.select("unwanted", "verdict"))) == {
        (True, "block"),
        (False, "allow"),
    }
    assert_no_python_or_cartesian_nodes(classified_df)


def test_listed_rules_override_mined_rules_and_block_wins_ties(spark, mined):
    rules = [("allow", "Free-Bets.test", "/en/"), ("block", None, None)]
    rules += [("allow", "tie.test", "/"), ("block", "tie.test", "/")]
    urls = [
        "http://free-bets.test/en/",
        "http://free-bets.test/fr/",
        "http://tie.test/",
        None,
    ] * 2
    pages_df = with_clashing_columns(
        table(spark, SCHEMAS["pages"], [(None, url) for url in urls])
    )
    listed_rules = url_filter.create_listed_rules(spark, rules)
    allowed_df = url_filter.drop_blocked(pages_df, listed_rules, mined)
    assert_rows(allowed_df.select("url"), [(urls[0],), (None,)] * 2)
    assert_extra_columns_unchanged(allowed_df)
    classified_df = url_filter.classify_urls(pages_df, listed_rules, mined)
    assert_extra_columns_unchanged(classified_df, "host", "path", "rule", "verdict")


def test_mining_handles_urls_with_many_frequent_tokens(spark):
    path = "/".join(f"part{i}" for i in range(60))
    examples = [(f"http://spam.test/{path}/{i}", True) for i in range(30)]
    examples += [(f"http://news.test/{i}", False) for i in range(30)]
    edge_cases = [(None, True), ("http://x.test/", None), ("no scheme", True)]
    edge_cases += [("http://once.test", True)] * 50
    rules_df = url_filter.mine_rules(
        table(spark, LABELLED_SCHEMA, examples + edge_cases)
    )
    pages_df = table(spark, LABELLED_SCHEMA, [*examples, ("http://once.test", False)])
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.create_listed_rules(spark, []), rules_df
    )
    assert set(collect_rows(classified_df.select("unwanted", "verdict"))) == {
        (True, "block"),
        (False, "allow"),
    }


def test_mining_collapses_thousands_of_co_occurring_tokens(spark):
    path = "/".join(f"part{i}" for i in range(3000))
    examples = [(f"http://site{n % 2}.test/{path}/{n}", n % 2 == 1) for n in range(24)]
    rules_df = url_filter.mine_rules(table(spark, LABELLED_SCHEMA, examples)).select(
        "tokens", "verdict"
    )
    assert_rows(rules_df, [(["host:site0"], "allow"), (["host:site1"], "block")])


def test_edge_case_urls(spark, tmp_path):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://xorg/",
        "HTTP://A.Example.ORG/es/1",
        "http://notexample.org/es/",
        "http://example.org/ES/",
        "http://example.org/en/19?x=/es/#y",
        "http://example.org?/es/",
        "http://example.org:80/es/",
        "http://É.com/de/\nline",
        "a://b://example.com/de/",
        "http://" + "a." * 20_000 + "com/fr/" + "/".join(map(str, range(20_000))),
    ]
    pages = [*enumerate(urls), (7, urls[7]), (None, urls[5])]
    classified_df = queries.url_verdicts(
        spark, write_tables(spark, tmp_path, pages=pages)
    )
    expected = [
        (page_id, *reference_verdict(url), None, None) for page_id, url in pages
    ]
    assert_rows(classified_df, expected)


def test_empty_input(spark, tmp_path):
    assert queries.url_verdicts(spark, write_tables(spark, tmp_path)).isEmpty()


def test_sample_pages_follow_listed_rules(spark, data_dir):
    results_by_id = {
        page_id: rest
        for page_id, *rest in collect_rows(queries.url_verdicts(spark, data_dir))
    }
    for page in run_sql(data_dir, "SELECT page_id, url FROM pages").to_pylist():
        *expected_match, expected_verdict = reference_verdict(page["url"])
        host, path, rule, verdict, mined_rule, _ = results_by_id.pop(page["page_id"])
        assert [host, path, rule] == expected_match
        assert verdict == expected_verdict or (rule is None and mined_rule)
    assert not results_by_id
