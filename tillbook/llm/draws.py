"""Sampling without replacement as SQL expressions, seeded by a key for reproducible results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.expressions import let, uniform

# Outcomes more than `_TAIL_CUTOFF * (standard deviation + 1)` from the mean have a probability
# below double precision.
_TAIL_CUTOFF = 10

_PERMUTATION_STEPS = 48


def hypergeometric(
    n_successes: Column, total: Column, n_draws: Column, key: Column
) -> Column:
    """Sample how many of `n_successes` items appear in `n_draws` draws from `total` items.

    Uses weighted reservoir sampling over the outcomes, deriving each weight from the ratio of
    successive probabilities. The number of steps is proportional to the standard deviation.
    """
    p = n_successes / F.greatest(total, F.lit(1))
    radius = _TAIL_CUTOFF * (F.sqrt(n_draws * p * (1 - p)) + 1)
    low = F.greatest(
        n_draws + n_successes - total, F.floor(n_draws * p - radius), F.lit(0)
    )
    high = F.least(n_draws, n_successes, F.ceil(n_draws * p + radius))

    def make_state(weight: Column, total_weight: Column, sample: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total_weight.alias("seen"), sample.alias("kept")
        )

    def update_state(acc: Column, k: Column) -> Column:
        weight = acc["weight"]
        total_weight = acc["seen"] + weight
        sample = F.when(uniform(key, k) * total_weight < weight, k).otherwise(
            acc["kept"]
        )
        ratio = (
            (n_successes - k)
            / (k + 1)
            * (n_draws - k)
            / (total - n_successes - n_draws + k + 1)
        )
        return make_state(weight * ratio, total_weight, sample)

    return F.aggregate(
        F.sequence(low, high), make_state(F.lit(1.0), F.lit(0.0), low), update_state
    )["kept"]


def multivariate_hypergeometric(counts: Column, n_draws: Column, key: Column) -> Column:
    """Sample how many of `n_draws` draws fall in each category, given an array of their sizes."""

    def make_state(total: Column, remaining_draws: Column, drawn: Column) -> Column:
        return F.struct(
            total.alias("total"), remaining_draws.alias("missing"), drawn.alias("drawn")
        )

    def update_state(acc: Column, count: Column) -> Column:
        total = acc["total"]
        remaining_draws = acc["missing"]
        drawn = acc["drawn"]
        return let(
            hypergeometric(
                count, total, remaining_draws, F.xxhash64(key, F.size(drawn))
            ),
            lambda n: make_state(
                total - count, remaining_draws - n, F.array_append(drawn, n)
            ),
        )

    initial_state = make_state(
        array_sum(counts), n_draws.cast("bigint"), F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial_state, update_state)["drawn"]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a random permutation of 0 .. `size` - 1, without sorting.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs up the values
    and pseudorandomly decides whether to swap each pair.
    """

    def apply_round(value: Column, round_number: Column) -> Column:
        def swap_or_not(partner: Column) -> Column:
            should_swap = F.xxhash64(key, round_number, F.greatest(value, partner)) < 0
            return F.when(should_swap, partner).otherwise(value)

        return let(
            F.pmod(F.pmod(F.xxhash64(key, round_number), size) - value, size),
            swap_or_not,
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_STEPS)),
        index.cast("bigint"),
        apply_round,
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
