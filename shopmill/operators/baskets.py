"""Exact item co-occurrence counts for baskets of any size.

Identical baskets are deduplicated and counted first. Only baskets up to a size threshold are
exploded into pairs, which bounds the work per item. Above the threshold, items that occur in
exactly the same large baskets form an equivalence class and are counted once, so a basket of a
million items produces a single class pair.

A `scope` is an itemset prefix. Counting pairs among the items that can follow a prefix gives the
itemsets that are two items longer, so the same routine handles every itemset size.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.operators.joins import lookup_join, tiled_join
from shopmill.operators.keyed import top_per_key
from shopmill.session import get_shuffle_partitions
from shopmill.sources.files import observe_metrics
from shopmill.sources.scratch import materialise

LARGE_BASKET_SIZE = 200

_SMALL_BASKET_SIZE = 16
_BASKET_COLUMNS = ["scope", "basket", "copies"]
_PAIR_KEYS = ["scope", "item", "partner"]
_PARTNER_CLASS_KEYS = ["scope", "partner_class"]
_PARTNER_RENAMES = {"item": "partner", "item_class": "partner_class"}


def find_top_cooccurring_items(
    baskets: DataFrame,
    top_n: int,
    min_count: int,
    size_threshold: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return each item's `top_n` most frequently co-occurring items in the `items` arrays.

    Ties are broken by ascending `partner`. The output columns are
    `item, partner_rank, partner, basket_count, confidence, lift`.
    """
    prepared = _Baskets.unscoped(baskets, size_threshold)
    pairs = prepared.pair_counts(min_count, partners_needed=top_n)
    top_pairs = top_per_key(
        pairs, ["item"], [F.desc("count"), "partner"], top_n, "partner_rank"
    )
    basket_items = prepared.rows.withColumn("item", F.explode("items"))
    item_counts = basket_items.groupBy("item").sum("copies")
    top_pairs = lookup_join(
        top_pairs, item_counts.toDF("item", "item_baskets"), ["item"]
    )
    top_pairs = lookup_join(
        top_pairs, item_counts.toDF("partner", "partner_baskets"), ["partner"]
    )
    confidence = F.col("count") / F.col("item_baskets")
    return top_pairs.select(
        "item",
        "partner_rank",
        "partner",
        F.col("count").alias("basket_count"),
        confidence.alias("confidence"),
        (confidence * prepared.count / F.col("partner_baskets")).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    max_size: int,
    min_count: int,
    size_threshold: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Find itemsets of size 2 to `max_size` that occur in at least `min_count` `items` arrays.

    Returns sorted `items`, `basket_count` and `support`. Only frequent itemsets are extended.
    """
    prepared = _Baskets.unscoped(baskets, size_threshold)
    support = F.col("count") / prepared.count
    levels = []
    for size in range(2, max_size + 1):
        frequent_pairs = prepared.pair_counts(min_count).filter("item < partner")
        if size < max_size:
            frequent_pairs = materialise(frequent_pairs)
            prepared = _Baskets.store(
                prepared.extensions(frequent_pairs), size_threshold
            )
        levels.append(frequent_pairs)
    return reduce(DataFrame.unionByName, levels).select(
        F.concat("scope", F.array("item", "partner")).alias("items"),
        F.col("count").alias("basket_count"),
        support.alias("support"),
    )


@dataclass(frozen=True)
class _Baskets:
    """Materialised `(scope, basket, copies, items)` rows with sorted, deduplicated items."""

    rows: DataFrame
    large: int
    count: int
    longest: int

    @classmethod
    def unscoped(cls, baskets: DataFrame, size_threshold: int) -> "_Baskets":
        items = F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items")
        deduped = baskets.groupBy(items).agg(F.count("*").alias("copies"))
        key_cols = {
            "scope": F.slice("items", 1, 0),
            "basket": F.md5(F.to_json("items")),
        }
        return cls.store(
            deduped.filter(F.size("items") > 0).withColumns(key_cols), size_threshold
        )

    @classmethod
    def store(cls, df: DataFrame, size_threshold: int) -> "_Baskets":
        df, observation = observe_metrics(
            df,
            count=sum_or_zero("copies"),
            longest=F.zeroifnull(F.max(F.size("items"))),
        )
        return cls(materialise(df), size_threshold, **observation.get)

    def pair_counts(
        self, min_count: int, partners_needed: int | None = None
    ) -> DataFrame:
        """Return `(scope, item, partner, count)` in both directions where `count >= min_count`.

        If `partners_needed` is set to N, pairs that cannot rank in an item's top N may be pruned.
        """
        both_directions = F.array(
            F.struct("item", "partner"),
            F.struct(F.col("partner").alias("item"), F.col("item").alias("partner")),
        )
        counts = (
            self._small_pairs().groupBy(*_PAIR_KEYS).agg(F.sum("copies").alias("count"))
        )
        counts = counts.select("scope", F.inline(both_directions), "count")
        if self.longest > self.large:
            counts = self._with_large_baskets(counts, min_count, partners_needed)
        return counts.filter(F.col("count") >= min_count)

    def extensions(self, frequent_pairs: DataFrame) -> DataFrame:
        """Build the projected baskets for the next itemset size.

        Each item is appended to the prefix, and only its frequent partners remain in `items`.
        """
        pairs = frequent_pairs.select(*_PAIR_KEYS)
        matched = lookup_join(self._small_pairs(), pairs, _PAIR_KEYS, "left_semi")
        if self.longest > self.large:
            basket_items = self._large_members()
            candidates = tiled_join(basket_items, pairs, ["scope", "item"])
            partners = basket_items.withColumnsRenamed(_PARTNER_RENAMES)
            matched = matched.unionByName(
                lookup_join(candidates, partners, partners.columns, "left_semi")
            )
        prefix = F.array_append("scope", F.col("item")).alias("scope")
        by_prefix = matched.groupBy(prefix, "basket", "copies")
        projected = by_prefix.agg(
            F.sort_array(F.collect_list("partner")).alias("items")
        )
        return projected.filter(F.size("items") > 1)

    def _small_pairs(self) -> DataFrame:
        """Explode baskets up to the size threshold into item pairs.

        Longer baskets are repartitioned because their output is far larger than their input.
        """

        def explode_with_suffixes(min_size: int, max_size: int) -> DataFrame:
            baskets = self.rows.filter(
                F.size("items").between(min_size, min(max_size, self.large))
            )
            basket_items = baskets.select(
                "*", F.posexplode("items").alias("position", "item")
            )
            suffix = F.slice("items", F.col("position") + 2, F.size("items"))
            return basket_items.select(*_BASKET_COLUMNS, "item", suffix.alias("later"))

        basket_items = explode_with_suffixes(2, _SMALL_BASKET_SIZE)
        if self.longest > _SMALL_BASKET_SIZE:
            num_partitions = get_shuffle_partitions(self.rows.sparkSession)
            repartitioned = explode_with_suffixes(
                _SMALL_BASKET_SIZE + 1, self.large
            ).repartition(num_partitions)
            basket_items = basket_items.union(repartitioned)
        return basket_items.select(
            *_BASKET_COLUMNS, "item", F.explode("later").alias("partner")
        )

    def _large_members(self) -> DataFrame:
        large_baskets = self.rows.filter(F.size("items") > self.large)
        return large_baskets.select(*_BASKET_COLUMNS, F.explode("items").alias("item"))

    def _with_large_baskets(
        self, small_counts: DataFrame, min_count: int, partners_needed: int | None
    ) -> DataFrame:
        classes, class_pair_counts = self._class_counts()
        partner_classes = classes.withColumnsRenamed(_PARTNER_RENAMES)

        enriched = lookup_join(small_counts, classes, ["scope", "item"])
        enriched = lookup_join(enriched, partner_classes, ["scope", "partner"])
        enriched = lookup_join(
            enriched, class_pair_counts, ["scope", "item_class", "partner_class"]
        )
        total_count = F.col("count") + F.coalesce("shared", F.lit(0))

        if partners_needed:
            # Items in a class tie, so only the lowest N can rank. Keep one extra for the self-pair.
            partner_classes = top_per_key(
                partner_classes,
                _PARTNER_CLASS_KEYS,
                ["partner"],
                partners_needed + 1,
                "rank",
            )
        frequent = tiled_join(
            class_pair_counts.filter(F.col("shared") >= min_count),
            classes,
            ["scope", "item_class"],
        )
        large_counts = tiled_join(
            materialise(frequent), partner_classes, _PARTNER_CLASS_KEYS
        )
        return (
            enriched.select(*_PAIR_KEYS, total_count.alias("count"))
            .union(large_counts.filter("item != partner").select(*_PAIR_KEYS, "shared"))
            .groupBy(*_PAIR_KEYS)
            .agg(F.max("count").alias("count"))
        )

    def _class_counts(self) -> tuple[DataFrame, DataFrame]:
        """Return each item's equivalence class and the large-basket count for each class pair."""
        basket_items = self._large_members()
        fingerprint = F.struct(
            F.bit_xor(F.xxhash64(F.lit(1), "basket")).alias("high"),
            F.bit_xor(F.xxhash64(F.lit(2), "basket")).alias("low"),
        )
        classes = materialise(
            basket_items.groupBy("scope", "item").agg(fingerprint.alias("item_class"))
        )
        basket_classes = materialise(
            lookup_join(basket_items, classes, ["scope", "item"])
            .drop("item")
            .distinct()
        )
        class_pairs = tiled_join(
            basket_classes,
            basket_classes.withColumnsRenamed(_PARTNER_RENAMES),
            _BASKET_COLUMNS,
        )
        by_class_pair = class_pairs.groupBy("scope", "item_class", "partner_class")
        return classes, materialise(by_class_pair.agg(F.sum("copies").alias("shared")))
