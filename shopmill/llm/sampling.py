"""Deterministic sampling that depends only on a seed, so task retries give the same result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.expressions import total
from shopmill.operators.columns import evaluate_once

# Tail cutoff: outcomes more than _REACH * (standard deviation + 1) from the mean have a combined
# probability that is negligible at double precision.
_REACH = 12
_SHUFFLE_ROUNDS = 48


def uniform(*seed: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived from the seed."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) / 2.0**53


def bounded_sample(df: DataFrame, max_rows: int, *seed: Column | str) -> DataFrame:
    """Sample close to `max_rows` rows and never more, or return all rows if they fit.

    Rows are filtered first, so only the sample is moved to a single task.
    """
    random_value = uniform(*seed)
    return (
        df.filter(random_value * df.count() < max_rows)
        .orderBy(random_value)
        .limit(max_rows)
    )


def hypergeometric(
    n_good: Column, n_bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of good items among `draws` items drawn without replacement.

    Uses weighted reservoir sampling in a single pass over the outcomes, deriving each weight from
    the ratio of consecutive probabilities.
    """
    population = F.greatest(n_good + n_bad, F.lit(1))
    mean = draws / population * n_good
    max_deviation = _REACH * (
        F.sqrt(mean * (n_bad / population) * (1 - draws / population)) + 1
    )
    lower_bound = F.greatest(F.lit(0), draws - n_bad, F.floor(mean - max_deviation))
    upper_bound = F.least(n_good, draws, F.ceil(mean + max_deviation))

    def make_state(weight: Column, total_weight: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total_weight.alias("passed"), choice.alias("choice")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        weight = acc["weight"]
        total_weight = acc["passed"] + weight
        is_selected = uniform(seed, outcome) * total_weight < weight
        ratio = (
            (n_good - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (n_bad - draws + outcome + 1)
        )
        return make_state(
            weight * ratio,
            total_weight,
            F.when(is_selected, outcome).otherwise(acc["choice"]),
        )

    initial_state = make_state(F.lit(1.0), F.lit(0.0), F.lit(0).cast("long"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["choice"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample the count of each category among `draws` items drawn without replacement."""

    def make_state(
        samples: Column, remaining_items: Column, remaining_draws: Column
    ) -> Column:
        return F.struct(
            samples.alias("taken"),
            remaining_items.alias("items"),
            remaining_draws.alias("wanted"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        samples = acc["taken"]
        remaining_items = acc["items"] - count
        remaining_draws = acc["wanted"]
        sample = hypergeometric(
            count, remaining_items, remaining_draws, F.xxhash64(seed, F.size(samples))
        )
        return evaluate_once(
            sample,
            lambda n: make_state(
                F.array_append(samples, n), remaining_items, remaining_draws - n
            ),
        )

    initial_state = make_state(
        F.array().cast("array<long>"), total(counts), draws.cast("long")
    )
    return F.aggregate(counts, initial_state, update_state)["taken"]


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map an index through a random permutation of `0 .. size - 1` without materialising it.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs up the
    indexes and swaps a random half of the pairs, so it is a bijection for any size.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_number), size) - current, size)
        return F.when(
            F.xxhash64(seed, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)
