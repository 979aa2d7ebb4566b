"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Exact duplicates are collapsed into one node. Nodes whose BagMinHash signatures match in a band
share an LSH bucket, and two nodes in a bucket are linked if their exact multiset similarity meets
the threshold. Clusters are the resulting connected components. Every pair in every bucket is
covered without enumerating all pairs:

1. Each bucket's most central node is its centre, and buckets with the same centre form a group.
   Each member is compared with the centre, which resolves a cluster of duplicates in about one
   comparison per member.
2. In groups that still span multiple clusters, a node is pruned if too few of its shingles occur in
   other clusters. This eliminates groups caused by shared boilerplate.
3. Remaining nodes outside the centre's cluster are compared with the rest of the group, in tiles
   distributed across tasks.

Text is lowercased and split on ASCII whitespace. A text shorter than a shingle becomes a single
shingle, so all texts without words, including nulls, form one cluster. A cluster's ID is its
minimum document ID, which is null only if all its IDs are null. Identical rows are treated as
ordinary duplicates, and empty input produces empty output. Texts are never truncated. Other
columns, regardless of their names, are ignored during clustering and preserved during filtering.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    xxhash64,
)

from tripflow.llm.bag_minhash import Bags, compute_band_keys, shingle_bags
from tripflow.llm.components import find_component_roots
from tripflow.llm.frames import (
    join_derived_columns,
    digest,
    filter_by_keys,
    store,
    text_or_empty,
    with_group_aggregates,
)
from tripflow.llm.hashing import iter_text_blocks
from tripflow.llm.overlap import similar_links
from tripflow.storage import temporary_folder

_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria and the LSH banding parameters used to generate candidates.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With the
    defaults, this false negative rate is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes be at least 1"
            )

    @classmethod
    def at(
        cls, threshold: float, slots: int = 192, max_miss_rate: float = 1e-4
    ) -> "Similarity":
        """Choose the most rows per band that stay within ``max_miss_rate`` at ``threshold``."""
        for rows in range(slots, 0, -1):
            if (1 - threshold**rows) ** (slots // rows) <= max_miss_rate:
                return cls(threshold=threshold, bands=slots // rows, rows=rows)
        raise ValueError(f"{slots} slots are too few for a threshold of {threshold}")


def _document_key(doc_id: str, text: str) -> Column:
    """Build a key that identifies a document and sorts by ID with nulls last."""
    return struct(
        col(doc_id).isNull().alias("unnamed"),
        col(doc_id).alias("id"),
        digest(text_or_empty(text)).alias("digest"),
    )


def _map_shingle_bags(
    texts: DataFrame, similarity: Similarity, name: str, transform
) -> DataFrame:
    """Replace ``text`` with array column ``name`` by applying ``transform`` to its shingle bag."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            bags = shingle_bags(block["text"], similarity.shingle_words)
            yield block.drop_columns("text").append_column(name, transform(bags))

    template = texts.drop("text").withColumn(name, lit(None).cast("array<bigint>"))
    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        map_batches, template.schema
    )


def _find_bucket_members(nodes: DataFrame, temp_dir: str) -> DataFrame:
    """Return ``bucket``, ``node`` and collision count (``meetings``) for multi-node buckets.

    Bands containing exactly the same nodes are merged into one bucket.
    """
    collisions = with_group_aggregates(
        nodes.select("node", explode("bands").alias("band")),
        "band",
        temp_dir,
        col("population") > 1,
        population=count("*"),
        bucket=bit_xor(xxhash64("node")),
    )
    return store(
        collisions.groupBy("bucket", "node").agg(F.sum("population").alias("meetings")),
        temp_dir,
    )


def _fetch_bags(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``bag`` and ``size`` for each ``node`` in a materialized table, joined on ``key``."""
    node_texts = join_derived_columns(
        texts, col("key"), candidates, lambda match: {"node": match["node"]}, "inner"
    )
    unique_texts = node_texts.drop("key").dropDuplicates(["node"])
    bags = _map_shingle_bags(unique_texts, similarity, "bag", Bags.occurrences)
    return bags.withColumn("size", size("bag"))


def _group_by_bucket_centre(
    members: DataFrame, collision_counts: DataFrame, temp_dir: str
) -> DataFrame:
    """Group the nodes of buckets that share a centre, using the centre's node ID as ``group``.

    A bucket's centre is its node with the most collisions overall, which is typically the original
    document among its variants.
    """
    centre = F.max(struct("meetings", "node"))["node"].alias("group")
    bucket_nodes = members.select("bucket", "node")
    centres = store(
        bucket_nodes.join(collision_counts, "node").groupBy("bucket").agg(centre),
        temp_dir,
    )
    return bucket_nodes.join(centres, "bucket").select("group", "node").distinct()


def _with_component_root(
    rows: DataFrame, roots: DataFrame, node: str, name: str
) -> DataFrame:
    """Add column ``name`` holding the connected component root of the ``node`` column."""
    joined = rows.join(roots.toDF(node, name), node, "left")
    return joined.withColumn(name, coalesce(name, node))


def _filter_multi_cluster_keys(rows: DataFrame, key: str, temp_dir: str) -> DataFrame:
    """Keep rows whose key occurs with more than one distinct ``root``."""
    has_multiple_roots = col("least") < col("greatest")
    filtered = with_group_aggregates(
        rows,
        key,
        temp_dir,
        has_multiple_roots,
        least=F.min("root"),
        greatest=F.max("root"),
    )
    return filtered.select(*rows.columns)


def _filter_unresolved_groups(
    groups: DataFrame,
    roots: DataFrame,
    bags: DataFrame,
    threshold: float,
    temp_dir: str,
) -> DataFrame:
    """Prune groups to the members that could still link two clusters."""
    non_centres = groups.filter(col("node") != col("group"))
    clustered = _with_component_root(
        _with_component_root(non_centres, roots, "node", "root"), roots, "group", "main"
    )
    unresolved = store(
        _filter_multi_cluster_keys(clustered, "group", temp_dir), temp_dir
    )
    unresolved_bags = bags.join(unresolved.select("node", "root").distinct(), "node")
    shingles = unresolved_bags.select(
        "node", "root", "size", explode("bag").alias("shingle")
    )
    candidates = (
        _filter_multi_cluster_keys(shingles, "shingle", temp_dir)
        .groupBy("node", "size")
        .count()
        .filter(col("count") / col("size") >= threshold)
    )
    remaining = _filter_multi_cluster_keys(
        store(unresolved.join(candidates, "node", "semi"), temp_dir), "group", temp_dir
    )
    return remaining.withColumn("pivot", col("root") != col("main"))


def _find_cluster_roots(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, temp_dir: str
) -> DataFrame:
    """Return the connected component roots for nodes that have a near-duplicate."""
    threshold = similarity.threshold
    members = _find_bucket_members(nodes, temp_dir)
    collision_counts = members.groupBy("node").agg(F.sum("meetings").alias("meetings"))
    candidates = store(
        collision_counts.join(nodes.select("node", "key"), "node"), temp_dir
    )
    bags = store(_fetch_bags(texts, candidates, similarity), temp_dir)
    groups = store(
        _group_by_bucket_centre(members, candidates, temp_dir).join(
            bags.drop("bag"), "node"
        ),
        temp_dir,
    )
    groups_with_pivots = groups.withColumn("pivot", col("node") == col("group"))
    roots = find_component_roots(
        similar_links(groups_with_pivots, bags, threshold, temp_dir), temp_dir
    )
    unresolved = _filter_unresolved_groups(groups, roots, bags, threshold, temp_dir)
    extra_edges = store(similar_links(unresolved, bags, threshold, temp_dir), temp_dir)
    return (
        roots
        if extra_edges.isEmpty()
        else find_component_roots(roots.union(extra_edges), temp_dir)
    )


def _assign_clusters(
    texts: DataFrame, similarity: Similarity, temp_dir: str
) -> DataFrame:
    """Return each row's ``key`` with its cluster's minimum key (``first``) and ``class_size``."""

    def compute_bands(bags: Bags) -> pa.ListArray:
        return compute_band_keys(bags, similarity.bands, similarity.rows)

    signatures = store(
        _map_shingle_bags(texts, similarity, "bands", compute_bands), temp_dir
    )
    nodes = store(
        signatures.groupBy(col("key.digest").alias("digest"))
        .agg(
            F.min("key").alias("key"),
            first("bands").alias("bands"),
            count("*").alias("rows"),
        )
        .withColumn("node", monotonically_increasing_id()),
        temp_dir,
    )
    roots = _find_cluster_roots(texts, nodes, similarity, temp_dir)
    clustered = store(
        _with_component_root(nodes.drop("bands"), roots, "node", "root"), temp_dir
    )
    clusters = with_group_aggregates(
        clustered, "root", temp_dir, first=F.min("key"), class_size=F.sum("rows")
    )
    doc_keys = signatures.select("key", col("key.digest").alias("digest"))
    return doc_keys.join(clusters.select("digest", "first", "class_size"), "digest")


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's cluster assignment: ``doc_id``, ``class_id`` and ``class_size``."""
    texts = docs.select(
        _document_key(doc_id, text).alias("key"), text_or_empty(text).alias("text")
    )
    with temporary_folder(docs.sparkSession, "near_dedup") as temp_dir:
        clusters = _assign_clusters(texts, similarity, temp_dir).select(
            "key.id", "first.id", "class_size"
        )
        return store(clusters.toDF("doc_id", "class_id", "class_size"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest ID and breaking ties by hash."""
    key = _document_key(doc_id, text)
    texts = docs.select(key.alias("key"), text_or_empty(text).alias("text"))
    with temporary_folder(docs.sparkSession, "near_dedup") as temp_dir:
        duplicate_keys = store(
            _assign_clusters(texts, similarity, temp_dir)
            .filter(col("class_size") > 1)
            .groupBy("key", (col("key") == col("first")).alias("stays"))
            .count()
            .filter(~col("stays") | (col("count") > 1))
        )
    deduped_docs = filter_by_keys(docs, key, duplicate_keys, "anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return deduped_docs
    # Only rows with the same ID and text need a shuffle for tie-breaking.
    tied_rows = (
        filter_by_keys(docs, key, tied_keys, "semi")
        .select(key, struct("*"))
        .toDF("key", "row")
    )
    representatives = tied_rows.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return deduped_docs.union(representatives.select("row.*"))
