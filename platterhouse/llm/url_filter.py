"""URL filtering with allow/block lists and association rules mined from labelled URLs. No Python runs on executors."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    size,
)

from platterhouse.llm.frames import pack_rows, unpack_rows
from platterhouse.operators.rows import deduplicate_by_key, union_by_name
from platterhouse.operators.side_tables import SideTable
from platterhouse.session import shuffle_partitions
from platterhouse.storage.scratch import materialize

_URL_PATTERN = "'://([^/?#]*)([^?#]*)([^#]*)'"
_HOST = f"translate(coalesce(regexp_extract(url, {_URL_PATTERN}, 1), ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PATH = f"coalesce(regexp_extract(url, {_URL_PATTERN}, 2), '')"
_QUERY = f"coalesce(regexp_extract(url, {_URL_PATTERN}, 3), '')"


def _words(prefix: str, component_sql: str) -> str:
    return rf"transform(regexp_extract_all(lower({component_sql}), r'\p{{L}}+', 0), word -> concat('{prefix}:', word))"


# The alphabetic tokens of a URL, each prefixed with its component (host, path or query).
_TOKENS = f"sort_array(array_distinct(concat({_words('host', _HOST)}, {_words('path', _PATH)}, {_words('query', _QUERY)})))"


def classify_urls(
    pages_df: DataFrame, listed_rules_df: DataFrame, mined_rules_df: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` to rows with a `url`.

    `listed_rules_df` has `host`, `path` and `verdict` (allow or block) columns. A listed rule matches its
    host and all subdomains by path prefix. The longest match is returned as `rule` and sets the verdict,
    with block winning ties. Any other URL is blocked if it contains all tokens of a rule in `mined_rules_df`
    (see `mine_rules`). The highest-confidence matching mined rule is reported in either case.

    Listed rules are looked up once per host and mined rules once per token set, rather than per URL.

    A null URL or one without `://` has an empty host and path and is allowed. Duplicate rows are preserved,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """
    packed_df = pack_rows(
        pages_df,
        host=expr(_HOST),
        path=expr(_PATH),
        basket=expr(f"array_join({_TOKENS}, ' ')"),
    )
    keys_df = materialize(packed_df.select("host", "basket").distinct())
    matched_df = _matches(
        keys_df.selectExpr("basket", "split(basket, ' ') AS tokens"),
        SideTable(mined_rules_df),
    )
    best_match_df = deduplicate_by_key(
        matched_df.drop("tokens"),
        ["basket"],
        [desc("confidence"), desc("support"), "items"],
    )
    rule_by_basket = SideTable(
        best_match_df.selectExpr(
            "basket", "array_join(items, ' ') AS mined_rule", "confidence"
        )
    )
    rules_by_host = _collect_rules_by_host(
        keys_df.select("host").distinct(), listed_rules_df
    )
    result_df = rule_by_basket.joined_to(
        rules_by_host.joined_to(packed_df, ["host"], "left"), ["basket"], "left"
    )
    result_df = result_df.withColumn(
        "longest", expr("get(filter(rules, each -> startswith(path, each.prefix)), 0)")
    )
    verdict = expr(
        "coalesce(longest.verdict, if(mined_rule IS NULL, 'allow', 'block'))"
    )
    result_df = result_df.withColumns({"rule": col("longest.rule"), "verdict": verdict})
    return unpack_rows(
        result_df, "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 2,
    basket_tokens: int = 8,
) -> DataFrame:
    """Mine token itemsets that predict `blocked` from rows with `url` and `blocked` columns.

    FP-growth finds itemsets of any size that occur in at least a `min_support` fraction of the blocked
    URLs and in at least `min_urls` of them. Each is then counted across all labelled URLs and kept if at
    least `min_confidence` of its matches are blocked and no proper subset is already a rule. FP-growth
    enumerates all itemsets, which is exponential in the token count, so URLs with more than `basket_tokens`
    frequent tokens are mined level-wise instead. That setting affects only performance, not the results.

    Each rule has sorted `items`, `support` as a URL count, `confidence`, and its rarest item as the index
    key `token`. Duplicate URLs count once and are blocked if any of their rows is. Rows with nulls are
    ignored, and the result is empty if no URL is blocked.
    """
    flags_df = labelled_df.select(
        "url", col("blocked").cast("boolean").cast("int").alias("blocked")
    ).dropna()
    urls_df = flags_df.groupBy("url").agg(F.max("blocked").alias("blocked"))
    aggs = [F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")]
    baskets_df = materialize(
        urls_df.withColumn("urls", lit(1))
        .groupBy(expr(f"{_TOKENS} AS tokens"))
        .agg(*aggs)
    )
    n_blocked = baskets_df.agg(F.sum("blocked")).first()[0] or 0
    min_count = max(min_urls, math.ceil(min_support * n_blocked), 1)

    tokens_df = baskets_df.selectExpr(
        "explode(tokens) AS token", "xxhash64(tokens) AS basket", "urls", "blocked"
    )
    token_counts_df = (
        tokens_df.groupBy("token").agg(*aggs).filter(f"blocked >= {min_count}")
    )
    frequent_tokens = SideTable(
        token_counts_df.selectExpr("token", "urls AS seen", "blocked / urls AS share")
    )
    by_basket = frequent_tokens.joined_to(
        tokens_df.filter("blocked > 0"), ["token"]
    ).groupBy("basket", "blocked")
    low_confidence_tokens = expr(
        f"collect_set(token) FILTER (WHERE share < {min_confidence}D) AS unsure"
    )
    blocked_baskets = SideTable(
        by_basket.agg(collect_set("token").alias("items"), low_confidence_tokens)
    )
    is_wide = size("items") > basket_tokens
    blocked_urls_df = urls_df.filter("blocked = 1").selectExpr(
        f"xxhash64({_TOKENS}) AS basket"
    )
    transactions_df = materialize(
        blocked_baskets.joined_to(blocked_urls_df, ["basket"])
        .filter(~is_wide)
        .select("items")
    )

    # A frequent itemset occurs in more than `slack` wide URLs or in at least `min_count - slack` of the others.
    n_wide = blocked_baskets.rows.filter(is_wide).agg(F.sum("blocked")).first()[0] or 0
    slack = min(n_wide, min_count // 2)
    itemsets_df = _mine_frequent_itemsets(transactions_df, min_count - slack)
    if n_wide > slack:
        itemsets_df = itemsets_df.union(
            _mine_itemsets_levelwise(
                blocked_baskets.rows.filter(is_wide),
                baskets_df,
                slack + 1,
                min_confidence,
            )
        )

    items_df = frequent_tokens.joined_to(
        itemsets_df.selectExpr("items", "explode(items) AS token"), ["token"]
    )
    indexed_df = items_df.groupBy("items").agg(
        expr("min_by(token, (seen, token)) AS token"), F.max("share").alias("share")
    )
    candidates = SideTable(
        indexed_df.filter(f"size(items) = 1 OR share < {min_confidence}D").select(
            "token", "items"
        )
    )
    itemset_counts_df = (
        _matches(baskets_df, candidates).groupBy("token", "items").agg(*aggs)
    )
    rules_df = itemset_counts_df.selectExpr(
        "token", "items", "blocked AS support", "blocked / urls AS confidence"
    )
    strong_rules = SideTable(
        rules_df.filter(f"support >= {min_count} AND confidence >= {min_confidence}D")
    )
    supersets_df = _matches(
        strong_rules.rows.selectExpr("items AS tokens"), strong_rules
    ).filter("size(items) < size(tokens)")
    return strong_rules.rows.join(
        supersets_df.selectExpr("tokens AS items"), "items", "left_anti"
    )


def label_by_host_words(pages_df: DataFrame, words: Sequence[str]) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a `url` is `blocked` if its host has any of these whole words."""
    host_tokens = lit([f"host:{word.lower()}" for word in words]).cast("array<string>")
    return pages_df.select(
        "url", arrays_overlap(expr(_words("host", _HOST)), host_tokens).alias("blocked")
    )


def _mine_frequent_itemsets(transactions_df: DataFrame, min_count: int) -> DataFrame:
    n_rows = transactions_df.count()
    if n_rows < min_count:
        return transactions_df.limit(0)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_rows,
        numPartitions=shuffle_partitions(transactions_df.sparkSession),
    )
    return fp_growth.fit(transactions_df).freqItemsets.selectExpr(
        "sort_array(items) AS items"
    )


def _mine_itemsets_levelwise(
    wide_df: DataFrame, baskets_df: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine candidate itemsets found in at least `min_count` blocked URLs of `wide_df`, one size at a time.

    An itemset is extended only while its confidence over `baskets_df` is below `min_confidence` and each of its
    tokens excludes some allowed URL. Otherwise, any superset that meets the threshold has a proper subset that
    also does, and so is not a minimal rule.
    """

    def filter_by_support(candidates_df: DataFrame) -> DataFrame:
        return (
            candidates_df.groupBy("items")
            .agg(F.sum("blocked").alias("support"))
            .filter(f"support >= {min_count}")
        )

    singletons_df = filter_by_support(
        wide_df.selectExpr(
            "blocked", "explode(transform(items, item -> array(item))) AS items"
        )
    )
    levels = [
        SideTable(
            singletons_df.selectExpr(
                "items[0] AS token", "items", "bigint(NULL) AS allowed_by_part"
            )
        )
    ]
    aggs = [
        expr("sum(urls - blocked) AS allowed"),
        expr("sum(blocked) / sum(urls) AS confidence"),
    ]
    can_extend = (
        f"confidence < {min_confidence}D AND coalesce(allowed < allowed_by_part, true)"
    )
    extensions_sql = "transform(filter(tokens, next -> next > element_at(items, -1)), next -> array_append(items, next))"
    while levels[-1].count:
        stats_df = (
            _matches(baskets_df, levels[-1])
            .groupBy("token", "items", "allowed_by_part")
            .agg(*aggs)
        )
        extendable = SideTable(
            stats_df.filter(can_extend).select("token", "items", "allowed")
        )
        matched_df = _matches(
            wide_df.selectExpr("unsure AS tokens", "blocked"), extendable
        )
        extended_df = filter_by_support(
            matched_df.selectExpr("blocked", f"explode({extensions_sql}) AS items")
        )
        subsets_df = extended_df.selectExpr(
            "items",
            "explode(transform(items, item -> array_remove(items, item))) AS part",
        )
        subsets_df = subsets_df.join(
            extendable.rows.selectExpr("items AS part", "allowed"), "part"
        )
        extended_df = subsets_df.groupBy("items").agg(
            count("*").alias("parts"), F.min("allowed").alias("allowed_by_part")
        )
        pruned_df = extended_df.filter("parts = size(items)")
        levels.append(
            SideTable(
                pruned_df.selectExpr("items[0] AS token", "items", "allowed_by_part")
            )
        )
    return union_by_name(level.rows.select("items") for level in levels)


def _matches(df: DataFrame, rule_index: SideTable) -> DataFrame:
    """Join each row to every rule whose items are a subset of its `tokens`. The join key is the rule's rarest item."""
    candidates_df = rule_index.joined_to(
        df.withColumn("token", explode("tokens")), ["token"]
    )
    return candidates_df.filter("forall(items, item -> array_contains(tokens, item))")


def _collect_rules_by_host(
    hosts_df: DataFrame, listed_rules_df: DataFrame
) -> SideTable:
    """Collect the listed `rules` for each host and its parent domains, in order of precedence."""
    rules = SideTable(
        listed_rules_df.selectExpr(
            "lower(host) AS domain", "coalesce(path, '') AS prefix", "verdict"
        ).dropna()
    )
    max_depth = rules.rows.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    domains_sql = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    matched_df = rules.joined_to(
        hosts_df.withColumn("domain", expr(f"explode({domains_sql})")), ["domain"]
    )
    sorted_rules = expr(
        "sort_array(collect_set(struct(-length(rule), verdict = 'allow', rule, prefix, verdict)))"
    )
    host_rules_df = matched_df.withColumn("rule", concat("domain", "prefix"))
    return SideTable(host_rules_df.groupBy("host").agg(sorted_rules.alias("rules")))
