"""Mix sources to target weights using a hypergeometric splitting tree.

Each source's documents are concatenated in random order, once per epoch, and the prefix that meets
its target is split into blocks of words. A tree recursively bisects the output shards, and each
node splits its exact block quotas with a multivariate hypergeometric draw. Each shard then takes
its own range of a permutation of each source's blocks and shuffles the documents assigned to it.
The result is equivalent to a global shuffle of the blocks, but needs no global sort and collects
only totals to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.llm.corpus import document_key, words
from shopmill.llm.expressions import int_divide, total, unique_column_name
from shopmill.llm.sampling import multivariate_hypergeometric, permute_index
from shopmill.operators.columns import array_constant, evaluate_once
from shopmill.operators.joins import lookup_join
from shopmill.operators.positions import number_rows
from shopmill.session import get_shuffle_partitions
from shopmill.sources.scratch import materialise

WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3

# Sources beyond this count are spread over additional trees, which bounds the width of a node.
_SOURCES_PER_TREE = 256
# Number of tree levels between repartitions of the nodes across the cluster.
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixLayout:
    """Partitioning settings for a mix. Each task sorts about `run_rows` documents of a source."""

    block_words: int = 2_048
    shard_blocks: int = 2_048
    run_rows: int = 1_000_000
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document texts. Created by `plan_mix`.

    `units` holds each `unit` (a key of id, text and source) with its `size` in words and number of
    `copies`. `targets` holds each source's `source_size` and `target`. `draws` has one row for each
    time a unit is sampled, with its `size`, `epoch`, `shard` and the `words` counted to the target.
    """

    docs: DataFrame
    units: DataFrame
    targets: DataFrame
    draws: DataFrame
    layout: MixLayout

    def account(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, epochs, source` for each input row."""
        usage = self.draws.groupBy("unit").agg(
            F.sum("words").alias("taken"), F.count("*").alias("epochs")
        )
        stats = lookup_join(self.units, self.targets, ["origin"], "inner").join(
            usage, "unit", "left"
        )
        exploded = stats.withColumn(
            "copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
        )
        return exploded.fillna(0, ["taken", "epochs"]).select(
            "unit.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "epochs",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with `epoch`, `words`, `shard` and a shuffled `slot` in the shard.

        Texts are never truncated. `words` is the text's word count, except in the one draw per
        source that crosses its target. Existing columns with these four names are replaced.
        """
        key_col = unique_column_name(self.docs, "unit")
        keyed = self.docs.withColumn(key_col, _unit_key()).drop(
            "epoch", "words", "shard", "slot"
        )
        draws = self.draws.drop("size").withColumnRenamed("unit", key_col)
        sampled = lookup_join(keyed, draws, [key_col], "inner")
        sort_hash = F.xxhash64(F.lit(self.layout.seed), key_col, "epoch")
        rank = F.row_number().over(
            Window.partitionBy("shard").orderBy(sort_hash, key_col, "epoch")
        )
        return sampled.withColumn("slot", rank.cast("long") - 1).drop(key_col)

    def whole_rows(self) -> DataFrame:
        """Return each input row unchanged, once per draw that uses at least half of its words.

        Intended for consumers that order the rows themselves and never truncate a text.
        """
        key_col = unique_column_name(self.docs, "unit")
        draws = self.draws.filter("2 * words >= size").select(
            F.col("unit").alias(key_col)
        )
        return lookup_join(
            self.docs.withColumn(key_col, _unit_key()), draws, [key_col], "inner"
        ).drop(key_col)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Return `(source, weight)`, assigned round-robin to sources in code point order, null last."""
    sources = docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    ranked, _ = number_rows(sources, ["unnamed", "source"], "rank")
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", array_constant(cycle, "double")[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    layout: MixLayout = MixLayout(),
) -> MixPlan:
    """Plan a mix of `fraction` times the corpus word count from a `(source, weight)` table.

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed
    to the others by weight. A source contributes exactly its target, rounded to a word, and the
    draw counts of its documents differ by at most one. The same rows and seed give the same mix.

    A null source is treated like any other, and a source without a positive weight contributes
    nothing. Texts without words, including nulls, are never sampled. Rows with the same id, text
    and source are sampled together, which can leave their source short by less than one word per
    row. An empty table produces an empty mix.
    """
    sizes = docs.select(
        _unit_key().alias("unit"), F.size(words()).cast("long").alias("size")
    )
    copy_counts = sizes.groupBy("unit", "size").agg(F.count("*").alias("copies"))
    units = materialise(copy_counts).withColumn("origin", F.struct("unit.source"))
    targets = _compute_targets(units, weights, fraction, max_epochs)
    budgets = targets.withColumn("budget", F.round("target").cast("long"))
    # Materialise the blocks, or the planner underestimates their row count as that of the sources.
    blocks = materialise(_assign_blocks_to_shards(budgets.filter("budget > 0"), layout))
    draws = lookup_join(
        _plan_draws(units, budgets, layout), blocks, ["origin", "block"], "inner"
    )
    return MixPlan(docs, units, targets, draws.drop("origin", "block"), layout)


def split_quotas(
    quotas: DataFrame, n_shards: int, n_trees: int = 1, seed: int = 0
) -> DataFrame:
    """Split `(origin, quota)` across shards, returning `(origin, quota, shard, first, count)`.

    For each origin, the shard ranges starting at `first` cover `0 .. quota - 1` exactly once. The
    totals of any two shards differ by at most one per tree.
    """
    members = F.sort_array(F.collect_list(F.struct("origin", "quota")))
    roots = quotas.groupBy(
        F.pmod(F.xxhash64("origin"), F.lit(n_trees)).alias("tree")
    ).agg(members.alias("members"))
    nodes = roots.select(
        "tree",
        total(F.col("members.quota")).alias("blocks"),
        F.lit(0).alias("low"),
        F.lit(n_shards).alias("high"),
        F.transform("members", lambda _: F.lit(0).cast("long")).alias("first"),
        F.col("members.quota").alias("count"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(
            "tree", "blocks", F.inline(_split_node(n_shards, seed))
        ).filter("low < high")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "tree", "low"
            )
    ranges = F.posexplode(F.arrays_zip("first", "count")).alias("member", "share")
    leaves = nodes.select("tree", F.col("low").alias("shard"), ranges).filter(
        "share.count > 0"
    )
    sources = roots.select("tree", F.posexplode("members").alias("member", "source"))
    return lookup_join(leaves, sources, ["tree", "member"], "inner").select(
        "source.*", "shard", "share.*"
    )


def _split_node(n_shards: int, seed: int) -> Column:
    """Split a node holding the blocks of shards `[low, high)` into its two children."""
    low, high, first, count = map(F.col, ["low", "high", "first", "count"])
    mid = int_divide(low + high, 2).cast("int")
    left_size = int_divide(F.col("blocks") * mid, n_shards) - int_divide(
        F.col("blocks") * low, n_shards
    )

    def build_child(*fields: Column) -> Column:
        return F.struct(*map(Column.alias, fields, ["low", "high", "first", "count"]))

    def build_children(left: Column) -> Column:
        right_first = F.zip_with(
            first, left, lambda start, left_count: start + left_count
        )
        right = F.zip_with(
            count, left, lambda parent_count, left_count: parent_count - left_count
        )
        return F.array(
            build_child(low, mid, first, left),
            build_child(mid, high, right_first, right),
        )

    node_seed = F.xxhash64(F.lit(seed), "tree", low, high)
    return evaluate_once(
        multivariate_hypergeometric(count, left_size, node_seed), build_children
    )


def _unit_key() -> Column:
    return document_key().withField("source", F.col("source"))


def _compute_targets(
    units: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute targets by raising words per unit of weight until uncapped sources absorb the excess."""
    sizes = units.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size")
    )
    by_origin = weights.groupBy(F.struct("source").alias("origin"))
    source_weights = by_origin.agg(F.sum("weight").alias("weight"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialise(
        sizes.join(source_weights, "origin", "left").withColumn("weight", weight)
    )
    cap = (F.col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        capped = F.col("weight") * scale > cap
        remaining = F.sum("source_size") * fraction - F.sum(
            F.when(capped, cap).otherwise(0)
        )
        (new_scale,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, F.col("weight"))))
        ).first()
        if new_scale is None or new_scale <= scale * (1 + 1e-12):
            break
        scale = new_scale
    target = F.least(F.col("weight") * scale, cap)
    return sources.select("origin", "source_size", target.alias("target"))


def _assign_blocks_to_shards(budgets: DataFrame, layout: MixLayout) -> DataFrame:
    """Return `(origin, block, shard)` for every block within a source's budget."""
    quota = int_divide(F.col("budget") + (layout.block_words - 1), layout.block_words)
    quotas = budgets.select("origin", quota.alias("quota"))
    n_sources, n_blocks = quotas.agg(F.count("*"), F.sum("quota")).first()
    n_shards = -(-(n_blocks or 1) // layout.shard_blocks)
    ranges = split_quotas(
        quotas, n_shards, n_sources // _SOURCES_PER_TREE + 1, layout.seed
    )
    ranks = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    repartitioned = ranges.repartition(
        get_shuffle_partitions(budgets.sparkSession), "origin", "shard"
    )
    block = permute_index(
        F.col("rank"), F.col("quota"), F.xxhash64(F.lit(layout.seed), "origin")
    )
    return repartitioned.withColumn("rank", ranks).select(
        "origin", block.alias("block"), "shard"
    )


def _plan_draws(units: DataFrame, budgets: DataFrame, layout: MixLayout) -> DataFrame:
    """Return each unit and epoch that starts within its source's budget, with its starting block."""
    with_budgets = lookup_join(
        _with_offsets(units, layout), budgets, ["origin"], "inner"
    )
    last_epoch = int_divide(
        F.col("budget") - F.col("offset") - 1, F.col("source_size")
    ).cast("int")
    epochs = with_budgets.filter("offset < budget").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    start = F.col("offset") + F.col("epoch") * F.col("source_size")
    return epochs.select(
        "origin",
        "unit",
        "size",
        "epoch",
        F.least("size", int_divide(F.col("budget") - start, F.col("copies"))).alias(
            "words"
        ),
        int_divide(start, layout.block_words).alias("block"),
    ).filter("words > 0")


def _with_offsets(units: DataFrame, layout: MixLayout) -> DataFrame:
    """Add each unit's word offset within its source, using a prefix sum partitioned into runs."""
    sort_hash = F.xxhash64(F.lit(layout.seed), "unit")
    n_runs = max(
        units.count() // layout.run_rows, get_shuffle_partitions(units.sparkSession)
    )
    span = F.col("size") * F.col("copies")
    with_runs = units.filter("size > 0").withColumns(
        {"run": F.shiftright(sort_hash, 63 - n_runs.bit_length()), "span": span}
    )

    def exclusive_sum(keys: list[str], *order_by: Column | str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("span").over(running_window) - F.col("span")

    totals = with_runs.groupBy("origin", "run").agg(F.sum("span").alias("span"))
    run_starts = totals.select(
        "origin", "run", exclusive_sum(["origin"], "run").alias("run_start")
    )
    offset = F.col("run_start") + exclusive_sum(["origin", "run"], sort_hash, "unit")
    return with_runs.join(run_starts, ["origin", "run"]).withColumn("offset", offset)
