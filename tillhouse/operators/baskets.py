"""Frequent pair and itemset mining, with exact counts even when some baskets are very large.

Both operators take `basket_items_df`, a materialized DataFrame of distinct `(basket, item)` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import union_all
from tillhouse.session import materialize

BLOCK_SIZE = 64
# Maximum number of deferred baskets per item. The rest are counted directly, so this never affects the result.
# Up to this rank, Spark also applies the per-item window limit before the shuffle.
MAX_DEFERRED = 999


def find_frequent_pairs(
    basket_items_df: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs in at least `min_support` baskets as `item_a` < `item_b`, `together`, `baskets_a` and `baskets_b`.

    Enumerating all pairs in a large basket does not scale, so three optimizations are applied. Infrequent items
    are pruned. Each item's largest baskets are deferred: they generate no candidate pairs, since a frequent pair
    must also occur in a smaller basket, and are only used afterwards to verify candidates from other baskets (prefix
    filtering; Chaudhuri, Ganti and Kaushik, 2006). The remainder of a large basket is split into blocks of about
    `block_size` items, which are distributed across the cluster.
    """
    support_df = materialize(
        basket_items_df.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    frequent_df = skew_join(
        basket_items_df, support_df, "item", "left_semi", spread_by="basket"
    )
    basket_sizes_df = (
        basket_items_df.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    with_size_df = materialize(
        skew_join(
            frequent_df,
            basket_sizes_df,
            "basket",
            spread_by="item",
            keys_like=basket_items_df,
        )
    )

    large_baskets_df = with_size_df.filter(F.col("size") > block_size)
    prefixes_df = materialize(
        _build_item_prefixes(large_baskets_df, min(min_support - 1, MAX_DEFERRED))
    )
    non_deferred_df = skew_join(
        with_size_df,
        prefixes_df.select("item", "resumes"),
        "item",
        "left",
        spread_by="basket",
    ).filter((F.col("size") <= block_size) | (_basket_sort_key() >= F.col("resumes")))
    pairs_df = _add_deferred_counts(
        _count_pairs(non_deferred_df, block_size),
        prefixes_df,
        large_baskets_df,
        basket_items_df,
        min_support,
    )
    return _join_item_attributes(pairs_df, support_df, basket_items_df).select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b"
    )


def find_frequent_itemsets(
    basket_items_df: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all itemsets of two or more items in at least `min_support` baskets, as sorted `items` and `baskets`.

    Itemsets are extended one item at a time from the frequent pairs, starting with their least frequent item. Each
    basket is projected to a `tail`, its items that are known to extend the current itemset, so row size does not grow
    with basket size. The longest array holds the more frequent items that form a frequent pair with a single item.
    """
    pairs_df = find_frequent_pairs(basket_items_df, min_support, block_size)
    a_is_rarer = F.col("baskets_a") <= F.col("baskets_b")
    extensions_df = materialize(
        pairs_df.select(
            F.array(
                F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b"))
            ).alias("items"),
            F.when(a_is_rarer, F.col("item_b"))
            .otherwise(F.col("item_a"))
            .alias("item"),
            F.col("together").alias("baskets"),
        )
    )
    itemset_dfs = [extensions_df]
    tails_df = _build_initial_tails(basket_items_df, extensions_df)
    while not extensions_df.isEmpty():
        expanded_df = materialize(_expand_itemsets(tails_df))
        grouped_candidates = expanded_df.select(
            "items", "weight", F.explode("tail").alias("item")
        ).groupBy("items", "item")
        extensions_df = materialize(
            grouped_candidates.agg(F.sum("weight").alias("baskets")).filter(
                F.col("baskets") >= min_support
            )
        )
        itemset_dfs.append(extensions_df)
        tails_df = _prune_tails(expanded_df, extensions_df)
    return union_all(itemset_dfs).select(
        F.sort_array(F.array_append("items", F.col("item"))).alias("items"), "baskets"
    )


def _basket_sort_key() -> Column:
    """Return the sort key for the global basket ordering shared by all items, largest basket first."""
    return F.struct((-F.col("size")).alias("descent"), "basket")


def _build_item_prefixes(large_baskets_df: DataFrame, prefix_length: int) -> DataFrame:
    """Return each item's `prefix_length` largest baskets (`deferred`) and the next basket's sort key (`resumes`)."""
    rank = F.row_number().over(Window.partitionBy("item").orderBy(_basket_sort_key()))
    largest_df = large_baskets_df.withColumn("rank", rank).filter(
        F.col("rank") <= prefix_length + 1
    )
    is_deferred = F.col("rank") <= prefix_length
    return largest_df.groupBy("item").agg(
        F.collect_list(F.when(is_deferred, F.col("basket"))).alias("deferred"),
        F.count_if(is_deferred).alias("length"),
        F.max(F.when(~is_deferred, _basket_sort_key())).alias("resumes"),
    )


def _count_pairs(with_size_df: DataFrame, block_size: int) -> DataFrame:
    block_count = F.ceil(F.col("size") / block_size)
    blocks_df = with_size_df.groupBy(
        "basket",
        block_count.alias("blocks"),
        F.pmod(F.xxhash64("item"), block_count).alias("block"),
    ).agg(F.collect_list("item").alias("members"))

    intra_block_pairs_df = blocks_df.select(
        "members", F.posexplode("members").alias("place", "one")
    ).select(
        "one",
        F.explode(F.slice("members", F.col("place") + 2, F.size("members"))).alias(
            "other"
        ),
    )
    later_blocks = F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias(
        "block"
    )
    cross_block_pairs_df = (
        blocks_df.filter(F.col("block") < F.col("blocks") - 1)
        .select("basket", F.col("members").alias("visitors"), later_blocks)
        .join(blocks_df.filter(F.col("block") > 0), ["basket", "block"])
        .select("members", F.explode("visitors").alias("one"))
        .select("one", F.explode("members").alias("other"))
    )
    return (
        intra_block_pairs_df.union(cross_block_pairs_df)
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("together"))
    )


def _add_deferred_counts(
    candidates_df: DataFrame,
    prefixes_df: DataFrame,
    large_baskets_df: DataFrame,
    basket_items_df: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add the deferred baskets containing both items to each candidate pair's count, and keep the frequent pairs.

    All such baskets are in the prefix of the item whose `resumes` is later or null. Only that prefix is probed for
    the other item, and only if the pair could still reach `min_support`.
    """

    def build_probe_key(side: str, other_side: str) -> Column:
        resumes = F.col(f"resumes_{side}")
        length = F.zeroifnull(f"length_{side}")
        sort_fields = [
            F.isnull(resumes).alias("never"),
            resumes.alias("resumes"),
            (-length).alias("brevity"),
        ]
        return F.struct(
            *sort_fields,
            F.col(f"item_{side}").alias("item"),
            F.col(f"item_{other_side}").alias("other"),
        )

    candidates_df = _join_item_attributes(
        candidates_df, prefixes_df.drop("deferred"), basket_items_df
    )
    probe = F.greatest(build_probe_key("a", "b"), build_probe_key("b", "a"))
    viable_pairs_df = materialize(
        candidates_df.filter(
            F.col("together") - probe["brevity"] >= min_support
        ).select(
            "item_a",
            "item_b",
            "together",
            probe["item"].alias("item"),
            probe["other"].alias("other"),
        )
    )
    deferred_matches_df = (
        skew_join(
            viable_pairs_df,
            prefixes_df.select("item", "deferred"),
            "item",
            spread_by="other",
        )
        .select(
            "item_a",
            "item_b",
            F.col("other").alias("item"),
            F.explode("deferred").alias("basket"),
        )
        .join(large_baskets_df, ["basket", "item"], "left_semi")
    )
    return (
        union_all(
            [viable_pairs_df, deferred_matches_df.withColumn("together", F.lit(1))]
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
        .filter(F.col("together") >= min_support)
    )


def _join_item_attributes(
    pairs_df: DataFrame, attributes_df: DataFrame, basket_items_df: DataFrame
) -> DataFrame:
    """Join per-item attributes to both items of each pair, suffixing the columns with `_a` and `_b`."""
    for side in "ab":
        join_key = f"item_{side}"
        suffixed_df = attributes_df.toDF(
            *(f"{name}_{side}" for name in attributes_df.columns)
        )
        pairs_df = skew_join(
            pairs_df,
            suffixed_df,
            join_key,
            "left",
            spread_by="*",
            keys_like=basket_items_df.withColumnRenamed("item", join_key),
        )
    return pairs_df


def _build_initial_tails(basket_items_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """For each `(basket, item)` row, collect the items in the same basket that extend it to a frequent pair."""
    paired_items_df = pairs_df.groupBy(F.col("items")[0].alias("start")).agg(
        F.collect_list("item").alias("partners")
    )
    start_items_df = basket_items_df.withColumnRenamed("item", "start")
    return (
        skew_join(start_items_df, paired_items_df, "start", spread_by="basket")
        .select("basket", "start", F.explode("partners").alias("item"))
        .join(basket_items_df, ["basket", "item"], "left_semi")
        .groupBy("basket", "start")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .select(F.array("start").alias("items"), "tail", F.lit(1).alias("weight"))
    )


def _expand_itemsets(tails_df: DataFrame) -> DataFrame:
    """Extend each itemset with each item in its tail, merging identical projected baskets into one weighted row."""
    remaining_tail = F.slice("tail", F.col("place") + 2, F.size("tail"))
    return (
        tails_df.select(
            "items", "tail", "weight", F.posexplode("tail").alias("place", "item")
        )
        .filter(F.col("place") < F.size("tail") - 1)
        .groupBy(
            F.array_append("items", F.col("item")).alias("items"),
            remaining_tail.alias("tail"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _prune_tails(expanded_df: DataFrame, extensions_df: DataFrame) -> DataFrame:
    """Filter each tail to the items that form a frequent itemset with its `items`."""
    itemset_key = F.to_json("items").alias("set_key")
    allowed_items_df = extensions_df.groupBy(itemset_key).agg(
        F.collect_list("item").alias("allowed")
    )
    joined_df = skew_join(
        expanded_df.select("*", itemset_key),
        allowed_items_df,
        "set_key",
        spread_by="tail",
    )
    return joined_df.select(
        "items", F.array_intersect("tail", "allowed").alias("tail"), "weight"
    )
