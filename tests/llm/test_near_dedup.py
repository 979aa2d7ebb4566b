"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_extra_columns_unchanged,
    random_words,
    text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows, run_sql, table
from tripflow.llm import near_dedup, overlap, queries
from tripflow.llm.components import find_component_roots


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_duplicate_clusters(docs):
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, content in docs:
        words = content.lower().encode().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = set(map(tuple, inverted_index.values()))
    pairs = {pair for doc_ids in groups for pair in combinations(doc_ids, 2)}

    def is_similar(left, right):
        shared = (shingle_counts[left] & shingle_counts[right]).total()
        return 5 * shared >= 4 * (
            shingle_counts[left].total() + shingle_counts[right].total() - shared
        )

    roots = reference_component_roots(
        shingle_counts, (pair for pair in pairs if is_similar(*pair))
    )
    sizes = Counter(roots.values())
    return [(doc_id, root, sizes[root]) for doc_id, root in roots.items()]


def replace_words(words, positions, prefix):
    return " ".join(
        f"{prefix}-{n}" if n in positions else word for n, word in enumerate(words)
    )


def test_connected_components_of_long_paths_stars_and_random_graphs(spark, tmp_path):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((n, 999) for n in range(400, 600)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected_roots = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(
        table(spark, "a bigint, b bigint", edges), str(tmp_path)
    )
    assert_rows(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )


def test_tiling_large_buckets_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(overlap, "TILE_SETS", 16)
    rng = random.Random(6)
    original = random_words(1, 150)
    texts = [
        replace_words(original, rng.sample(range(150), rng.randint(2, 4)), n)
        for n in range(150)
    ]
    texts += [
        replace_words(random_words(2, 200), range(0, 10 * step, 10), "x")
        for step in range(0, 20, 3)
    ]
    texts += [f"{text(3, 60)} {text(100 + n, n % 40)}" for n in range(120)]
    docs = list(enumerate(rng.sample(texts, len(texts))))
    expected = reference_duplicate_clusters(docs)
    assert 50 < len({root for _, root, _ in expected}) < 250
    assert_rows(
        near_dedup.find_duplicate_clusters(
            table(spark, TEXT_SCHEMA, docs).repartition(4)
        ),
        expected,
    )


def test_large_clusters_and_boilerplate_need_few_comparisons(spark, monkeypatch):
    comparison_counts = []

    def similar_links_spy(groups_df, *args):
        group_sizes_df = (
            groups_df.groupBy("group").agg({"*": "count"}).toDF("group", "members")
        )
        pivots_df = groups_df.filter("pivot").join(group_sizes_df, "group")
        comparison_counts.append(pivots_df.groupBy().sum("members").first()[0] or 0)
        return overlap.similar_links(groups_df, *args)

    monkeypatch.setattr(near_dedup, "similar_links", similar_links_spy)
    rng = random.Random(7)
    original = random_words(1, 120)
    variants = [
        replace_words(original, rng.sample(range(120), 2), n) for n in range(999)
    ]
    paired_texts = [
        f"{text(2, 80)} {text(100 + n // 2, 40)} day{n}" for n in range(1000)
    ]
    docs_df = table(
        spark, TEXT_SCHEMA, enumerate([*variants, " ".join(original), *paired_texts])
    )
    expected = [(n, 0, 1000) if n < 1000 else (n, n - n % 2, 2) for n in range(2000)]
    assert_rows(near_dedup.find_duplicate_clusters(docs_df), expected)
    assert sum(comparison_counts) < 20_000


def test_threshold_is_inclusive_and_repeated_shingles_are_counted(spark):
    phrase = text(3, 10) + " "
    texts = [
        text(1, 104),
        text(1, 84),
        text(2, 104),
        text(2, 83),
        phrase * 10,
        phrase * 20,
    ]
    clusters_df = near_dedup.find_duplicate_clusters(
        table(spark, TEXT_SCHEMA, enumerate(texts))
    )
    assert_rows(clusters_df.drop("class_size"), enumerate([0, 0, 2, 3, 4, 5]))


def test_lsh_banding_is_derived_from_threshold():
    assert near_dedup.Similarity.at(0.8) == near_dedup.Similarity()
    assert near_dedup.Similarity.at(0.5) == near_dedup.Similarity(
        5, 0.5, bands=96, rows=2
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = text(1, 200_000)
    clusters = [
        [(1, None), (2, ""), (3, " \n")],
        [(4, "two words"), (4, "two words"), (5, "TWO  words"), (None, "two words")],
        [(4, "same id but another text")],
        [(None, "no id at all"), (None, "no id at all")],
        [(6, long_text), (7, f"{long_text} and more")],
    ]
    docs_df = with_clashing_columns(
        table(spark, TEXT_SCHEMA, [row for rows in clusters for row in rows])
    )
    expected = [
        (doc_id, rows[0][0], len(rows)) for rows in clusters for doc_id, _ in rows
    ]
    assert_rows(near_dedup.find_duplicate_clusters(docs_df), expected)
    deduplicated_df = near_dedup.drop_near_duplicates(docs_df)
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [rows[0] for rows in clusters]
    )
    assert_extra_columns_unchanged(deduplicated_df)


def test_empty_input(spark, tmp_path):
    assert queries.near_duplicate_classes(
        spark, write_tables(spark, tmp_path)
    ).isEmpty()


def test_sample_documents_match_reference(spark, data_dir):
    docs = zip(
        *run_sql(data_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    expected = [
        (doc_id, root) for doc_id, root, _ in reference_duplicate_clusters(docs)
    ]
    assert_rows(queries.near_duplicate_classes(spark, data_dir), expected)
