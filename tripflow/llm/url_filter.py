"""URL filtering with a host/path allowlist and blocklist, plus association rules mined from labels.

Listed rules take precedence. If none matches, the highest-confidence mined rule whose tokens all
appear in the URL applies. Unmatched URLs are allowed, and ties are resolved in favour of blocking.

Verdicts depend only on the URL, so duplicate rows get the same one. A URL that is null or lacks
``://`` has an empty host and path and no tokens. Mining deduplicates examples, ignores those with
a null URL or label, and returns no rules if too few remain. URLs are never truncated, and empty
input gives empty output. Input columns are preserved unless an output column has the same name.
"""

import math
from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tripflow.llm.frames import (
    join_derived_columns,
    broadcast_if_small,
    digest,
    lower_ascii,
    filter_by_keys,
    store,
    text_or_empty,
)
from tripflow.session import create_empty_dataframe
from tripflow.storage import temporary_folder

ALLOW, BLOCK = "allow", "block"
LISTED_RULE_TYPE = "struct<verdict:string,host:string,path:string>"
MINED_RULE_SCHEMA = "tokens array<string>, verdict string, anchor string, support bigint, confidence double"
# FP-growth enumerates every subset of a frequent basket: about a thousand at this size.
MAX_FP_GROWTH_BASKET_SIZE = 10
# For larger baskets, mine itemsets up to this size, then extend them one token at a time.
SEED_ITEMSET_SIZE = 3
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing ASCII."""
    return lower_ascii(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct tokens, prefixed by component: ``host:casino``, ``path:en``."""

    def extract_tokens(component: str, group: int) -> Column:
        text = lower(regexp_extract(url, _URL_PARTS_PATTERN, group))
        words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """A table of a few ``(verdict, host, path)`` rules. Read a long list from files instead."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(inline(entries.cast(f"array<{LISTED_RULE_TYPE}>")))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of the row's ``tokens``.

    The inverted index keys each rule by its rarest token, limiting join fan-out on common tokens.
    """
    inverted_index = broadcast_if_small(rules).select(
        col("anchor").alias("token"), struct(*rules.columns).alias("rule")
    )
    candidates = df.withColumn("token", explode_outer("tokens")).join(
        inverted_index, "token"
    )
    return candidates.filter(F.size(array_except("rule.tokens", "tokens")) == 0).drop(
        "token"
    )


def _find_frequent_tokens(examples: DataFrame, min_support_count: int) -> DataFrame:
    """Find frequent tokens, grouping those that occur in exactly the same URLs.

    Each group has a representative ``token``, its members (``twins``) and a count (``urls``).
    Equivalent tokens are redundant within a rule, and a URL template can produce thousands.
    """
    return (
        examples.select("key", "verdict", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            count("*").alias("urls"), bit_xor(xxhash64("key", "verdict")).alias("which")
        )
        .filter(col("urls") >= min_support_count)
        .groupBy("urls", "which")
        .agg(F.min("token").alias("token"), collect_list("token").alias("twins"))
        .drop("which")
    )


def _build_baskets(examples: DataFrame, tokens: DataFrame) -> DataFrame:
    """Collect each example's frequent tokens as verdict-prefixed ``items``: ``block host:bets``."""
    return (
        examples.select("key", "verdict", explode("tokens").alias("token"))
        .join(broadcast_if_small(tokens), "token", "semi")
        .groupBy("key", "verdict")
        .agg(collect_list(concat_ws(" ", "verdict", "token")).alias("items"))
        .select("items")
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support_count: int
) -> tuple[DataFrame, bool]:
    """Return candidate itemsets, some below minimum support, and whether the search is complete.

    FP-growth has no length limit, so long baskets use PrefixSpan, which has one. In that case,
    itemsets larger than ``SEED_ITEMSET_SIZE`` are left for :func:`_grow_rules` to find. Splitting
    by length loses nothing: one of the two groups holds at least half of an itemset's support.
    """
    is_short = F.size("items") <= MAX_FP_GROWTH_BASKET_SIZE
    half_support = math.ceil(min_support_count / 2)
    n_short, n_long = baskets.agg(count_if(is_short), count_if(~is_short)).first()
    itemsets = baskets.limit(0)
    if n_short >= half_support:
        fp_growth = FPGrowth(minSupport=(half_support - 0.5) / n_short)
        itemsets = itemsets.union(
            fp_growth.fit(baskets.filter(is_short)).freqItemsets.select("items")
        )
    if n_long >= half_support:
        prefix_span = PrefixSpan(
            minSupport=(half_support - 0.5) / n_long, maxPatternLength=SEED_ITEMSET_SIZE
        )
        sequences = baskets.filter(~is_short).select(array("items").alias("sequence"))
        patterns = prefix_span.findFrequentSequentialPatterns(sequences)
        itemsets = itemsets.union(patterns.select(flatten("sequence")))
    return itemsets, n_long < half_support


def _itemsets_to_rules(itemsets: DataFrame) -> DataFrame:
    """Convert itemsets to rules that map sorted ``tokens`` to a ``verdict``."""
    tokens = transform("items", lambda item: substring_index(item, " ", -1))
    verdict = substring_index(col("items")[0], " ", 1)
    return itemsets.select(sort_array(tokens).alias("tokens"), verdict.alias("verdict"))


def _with_anchor_token(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Deduplicate rules and add each rule's rarest token as ``anchor``."""
    return (
        rules.withColumn("token", explode("tokens"))
        .join(broadcast_if_small(tokens), "token")
        .groupBy("tokens", "verdict")
        .agg(F.min(struct("urls", "token"))["token"].alias("anchor"))
    )


def _filter_by_support(
    rules: DataFrame, examples: DataFrame, min_support_count: int
) -> DataFrame:
    """Keep the rules that meet the minimum support.

    Adds ``support``, ``confidence`` and the number of counterexamples (``against``).
    """
    support = count_if(col("verdict") == col("rule.verdict"))
    match_count = count("*")
    return (
        _join_matching_rules(examples, rules)
        .groupBy("rule")
        .agg(
            support.alias("support"),
            (support / match_count).alias("confidence"),
            (match_count - support).alias("against"),
        )
        .filter(col("support") >= min_support_count)
        .select("rule.*", "support", "confidence", "against")
    )


def _join_parent_rules(
    rules: DataFrame, parent_rules: DataFrame, *join_keys: str
) -> DataFrame:
    """Return each rule once per parent: a rule with one token removed and equal ``join_keys``."""
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    parent_keys = parent_rules.select(col("tokens").alias("part"), *join_keys)
    return rules.withColumn("part", explode(subsets)).join(
        parent_keys, ["part", *join_keys], "semi"
    )


def _filter_improvable_rules(rules: DataFrame, parent_rules: DataFrame) -> DataFrame:
    """Keep the rules that have counterexamples, but fewer than each of their parents.

    Other rules can be pruned: for any extension of them, a shorter rule is at least as confident.
    """
    redundant_rules = _join_parent_rules(rules, parent_rules, "verdict", "against")
    return rules.filter(col("against") > 0).subtract(
        redundant_rules.select(*rules.columns)
    )


def _generate_candidate_rules(rules: DataFrame, size: int) -> DataFrame:
    """Generate Apriori candidates of ``size`` + 1 tokens whose parents are all in ``rules``."""
    split_rules = rules.select(
        "verdict", F.slice("tokens", 1, size - 1), col("tokens")[size - 1]
    )
    candidates = (
        split_rules.toDF("verdict", "stem", "one")
        .join(split_rules.toDF("verdict", "stem", "other"), ["verdict", "stem"])
        .filter(col("one") < col("other"))
        .select(concat("stem", array("one", "other")).alias("tokens"), "verdict")
    )
    parent_counts = (
        _join_parent_rules(candidates, rules, "verdict")
        .groupBy("tokens", "verdict")
        .count()
    )
    return parent_counts.filter(col("count") == size + 1).drop("count")


def _grow_rules(
    rules: DataFrame,
    examples: DataFrame,
    tokens: DataFrame,
    min_support_count: int,
    temp_dir: str,
) -> DataFrame:
    """Extend rules of ``SEED_ITEMSET_SIZE`` tokens, level by level, until none can be improved."""
    size = SEED_ITEMSET_SIZE
    parent_rules, current_rules = (
        rules.filter(F.size("tokens") == n) for n in (size - 1, size)
    )
    while not current_rules.isEmpty():
        improvable_rules = store(
            _filter_improvable_rules(current_rules, parent_rules), temp_dir
        )
        candidates = store(
            _with_anchor_token(
                _generate_candidate_rules(improvable_rules, size), tokens
            ),
            temp_dir,
        )
        parent_rules = current_rules
        current_rules = store(
            _filter_by_support(candidates, examples, min_support_count), temp_dir
        )
        rules, size = rules.union(current_rules), size + 1
    return rules.distinct()


def _drop_redundant_rules(rules: DataFrame, max_rule_size: int) -> DataFrame:
    """Drop rules subsumed by a shorter rule with the same verdict and no lower confidence."""
    redundant_rules = _join_matching_rules(
        rules, rules.filter(F.size("tokens") < max_rule_size)
    ).filter(
        (F.size("rule.tokens") < F.size("tokens"))
        & (col("rule.verdict") == col("verdict"))
        & (col("rule.confidence") >= col("confidence"))
    )
    return rules.subtract(redundant_rules.drop("rule"))


def _expand_equivalent_tokens(
    rules: DataFrame, tokens: DataFrame, max_rule_size: int
) -> DataFrame:
    """Expand each rule to all equivalent tokens, since these may occur separately in new URLs."""

    def replace_token(token: Column) -> Column:
        return when(token == col("token"), coalesce("twin", token)).otherwise(token)

    for position in range(max_rule_size):
        rules = (
            rules.withColumn("token", get("tokens", position))
            .join(broadcast_if_small(tokens), "token", "left")
            .withColumn("twin", explode_outer("twins"))
            .withColumn("tokens", transform("tokens", replace_token))
            .withColumn("anchor", replace_token(col("anchor")))
            .select(*rules.columns)
        )
    return rules.withColumn("tokens", sort_array("tokens"))


def mine_rules(
    labelled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "unwanted",
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine token-to-verdict association rules with FP-growth; a true ``label_col`` means block.

    A rule must hold for at least ``min_count`` examples, a ``min_support`` fraction of all
    examples, and a ``min_confidence`` fraction of those it matches. The search is exhaustive over
    all tokens and examples, and a qualifying rule is returned unless it contains a shorter rule
    that is at least as confident. Rule length is unbounded, so the cost grows with the number of
    frequent itemsets, exponentially in the worst case.
    """
    spark = labelled_df.sparkSession
    with temporary_folder(spark, "url_rules") as temp_dir:
        examples = store(
            labelled_df.select(
                col(url_col).alias("url"), col(label_col).cast("boolean").alias("bad")
            )
            .dropna()
            .distinct()
            .select(
                digest(col("url")).alias("key"),
                when(col("bad"), BLOCK).otherwise(ALLOW).alias("verdict"),
                tokenize_url(col("url")).alias("tokens"),
            ),
            temp_dir,
        )
        n_examples = examples.count()
        min_support_count = max(min_count, math.ceil(min_support * n_examples), 1)
        if n_examples < min_support_count:
            return create_empty_dataframe(spark, MINED_RULE_SCHEMA)

        tokens = store(_find_frequent_tokens(examples, min_support_count), temp_dir)
        itemsets, is_complete = _mine_frequent_itemsets(
            store(_build_baskets(examples, tokens), temp_dir), min_support_count
        )
        candidates = store(
            _with_anchor_token(_itemsets_to_rules(itemsets), tokens), temp_dir
        )
        rules = _filter_by_support(candidates, examples, min_support_count)
        if not is_complete:
            rules = _grow_rules(
                store(rules, temp_dir), examples, tokens, min_support_count, temp_dir
            )
        confident_rules = store(
            rules.filter(col("confidence") >= min_confidence).drop("against"), temp_dir
        )
        max_rule_size = confident_rules.agg(F.max(F.size("tokens"))).first()[0] or 0
        return store(
            _expand_equivalent_tokens(
                _drop_redundant_rules(confident_rules, max_rule_size),
                tokens,
                max_rule_size,
            )
        )


def _match_listed_rules(
    urls: DataFrame, listed_rules: DataFrame, temp_dir: str
) -> DataFrame:
    """Return the listed rules that match each URL, as structs that sort by precedence."""
    valid_rules = store(
        listed_rules.filter(
            col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
        ).select(
            "verdict",
            lower_ascii(col("host")).alias("domain"),
            text_or_empty("path").alias("prefix"),
        ),
        temp_dir,
    )
    max_depth = valid_rules.agg(F.max(F.size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    rule_name = concat("domain", "prefix")
    match = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name")
    )
    return (
        urls.withColumn("host", extract_host(col("url")))
        .withColumn("domain", explode(array_distinct(domains)))
        .join(broadcast_if_small(valid_rules), "domain")
        .filter(extract_path(col("url")).startswith(col("prefix")))
        .select("key", match.alias("listed"))
    )


def _select_best_rules(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame, url_col: str
) -> DataFrame:
    """Select the best listed rule and best mined rule for each distinct URL that has a match."""
    urls = pages.select(
        digest(text_or_empty(url_col)).alias("key"), text_or_empty(url_col).alias("url")
    )
    mined_matches = _join_matching_rules(
        urls.select("key", tokenize_url(col("url")).alias("tokens")), mined_rules
    ).select(
        "key", struct("rule.confidence", "rule.verdict", "rule.tokens").alias("mined")
    )
    with temporary_folder(pages.sparkSession, "url_filter") as temp_dir:
        matches = _match_listed_rules(urls, listed_rules, temp_dir).unionByName(
            mined_matches, allowMissingColumns=True
        )
        aggregations = (
            F.max(rule_type).alias(rule_type) for rule_type in ("listed", "mined")
        )
        return store(matches.groupBy("key").agg(*aggregations))


def _resolve_verdict(best_rules: Column) -> Column:
    return coalesce(
        best_rules["listed"]["verdict"], best_rules["mined"]["verdict"], lit(ALLOW)
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the listed ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    A listed rule matches its host and all subdomains if the URL's path starts with the rule's.
    The longest match takes precedence. Listed rules without a host or a valid verdict are ignored.
    """

    def build_output_columns(best_rules: Column) -> dict[str, Column]:
        return {
            "host": extract_host(text_or_empty(url_col)),
            "path": extract_path(text_or_empty(url_col)),
            "rule": best_rules["listed"]["name"],
            "verdict": _resolve_verdict(best_rules),
            "mined_rule": array_join(best_rules["mined"]["tokens"], " "),
            "confidence": best_rules["mined"]["confidence"],
        }

    return join_derived_columns(
        pages,
        digest(text_or_empty(url_col)),
        _select_best_rules(pages, listed_rules, mined_rules, url_col),
        build_output_columns,
    )


def drop_blocked(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Return the pages that :func:`classify_urls` allows."""
    best_rules = _select_best_rules(pages, listed_rules, mined_rules, url_col)
    blocked_keys = best_rules.filter(
        _resolve_verdict(struct("listed", "mined")) == BLOCK
    ).select("key")
    return filter_by_keys(
        pages, digest(text_or_empty(url_col)), store(blocked_keys), "anti"
    )
