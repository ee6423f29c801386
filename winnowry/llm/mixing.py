"""Mix sources to token targets by entropy balancing (Hainmueller, 2012), using only native Spark.

Among the sampling rates that meet each source's target and respect a cap on copies, those that
minimize the KL divergence from sampling every document once have the form

    rate = min(cap, exp(tilt * size))

with one tilt per source. The tilts minimize the convex dual, whose gradient is the sampled token
count minus the target. Each Newton step is one distributed aggregation over the size histogram.

Rates are rounded to integer copy counts by Pareto order sampling (Rosén, 1997): documents are ranked
by a random draw weighted by the fractional part of their rate, and rounded up in that order until
the target is reached.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import index_range
from winnowry.functions.randomness import uniform
from winnowry.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from winnowry.llm.texts import word_count
from winnowry.operators.joins import null_safe_join, lookup
from winnowry.operators.ordering import with_global_row_number, with_running_total
from winnowry.workspace import checkpoint, materialize

_TOLERANCE = 1e-6


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    numbered = with_global_row_number(
        sources.orderBy(F.col("source").asc_nulls_last()), "place"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


class Mixture:
    """Sampling rates and copy counts for each row of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` has ``source`` and ``weight``; sources without a positive weight are excluded. A
    total of ``budget`` times the corpus word count is allocated to sources by weight. Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed. A source's
    sampled word count differs from its target by at most half its longest document. The result
    depends only on the input rows and ``seed``.

    Null is treated as a regular source. Texts that are null or contain no words have size 0 and are
    sampled once, unless their source is excluded. Texts are not truncated. Rows with the same id,
    source and text get the same number of copies and are rounded as one long document. Ids may be
    null. Empty input returns an empty result.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        budget: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
    ):
        if budget < 0 or max_copies < 1:
            raise ValueError("need a budget of 0 or more and at least one copy")
        self._docs, self._cap = docs, max_copies
        self._rows = alias_passthrough_columns(
            docs,
            doc_id="doc_id",
            source="source",
            size=word_count("text"),
            draw=uniform(seed, "doc_id", "text"),
        )
        self._sizes = materialize(self._rows.select("doc_id", "source", "size", "draw"))
        histogram = materialize(
            self._sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
        )
        source_tilts = self._solve_tilts(
            histogram, self._targets(histogram, weights, budget)
        )
        self._sources = checkpoint(self._with_cutoffs(source_tilts))

    def rates(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, its source's ``source_size`` and
        ``target``, and its ``rate``, ``copies`` and sampled word count (``taken``).
        """
        return self._with_copies(self._sizes).select(
            *("doc_id", "source", "size", "source_size", "target", "rate", "copies"),
            (F.col("copies") * F.col("size")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with the same columns as the input."""
        sampled = self._with_copies(self._rows).select(
            "*", F.explode(index_range(F.col("copies")))
        )
        return restore_passthrough_columns(self._docs, sampled)

    def _targets(
        self, histogram: DataFrame, weights: DataFrame, budget: float
    ) -> DataFrame:
        """Allocate the word budget by water-filling, redistributing the excess of capped sources."""
        source_stats = histogram.groupBy("source").agg(
            F.sum(F.col("n") * F.col("size")).alias("source_size"),
            F.sum("n").alias("source_rows"),
            F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"),
            F.max("size").alias("longest"),
        )
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted = null_safe_join(source_stats, source_weights, ["source"], "left")
        sources = checkpoint(
            weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )

        weight = F.col("weight")
        max_words = self._cap * F.col("source_size")
        words_per_weight = 0.0
        while True:
            is_capped = words_per_weight * weight >= max_words
            remaining_budget, uncapped_weight = sources.agg(
                budget * F.sum("source_size")
                - F.sum(F.when(is_capped, max_words).otherwise(0)),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            if (
                not uncapped_weight
                or remaining_budget / uncapped_weight <= words_per_weight
            ):
                return sources.withColumn(
                    "target",
                    F.least(words_per_weight * weight, max_words.cast("double")),
                )
            words_per_weight = remaining_budget / uncapped_weight

    def _rate(self) -> Column:
        exponent = F.col("tilt") * F.col("size")
        return (
            F.when(F.col("weight") == 0, 0.0)
            .when(F.col("size") == 0, 1.0)
            .when(exponent >= math.log(self._cap), float(self._cap))
            .otherwise(F.exp(exponent))
        )

    def _solve_tilts(self, histogram: DataFrame, sources: DataFrame) -> DataFrame:
        """Solve for all source tilts at once using Newton's method with a bisection fallback."""
        target, tilt, low, high = map(F.col, ("target", "tilt", "low", "high"))
        gradient = F.col("gradient")
        tokens = F.col("n") * F.col("size")

        # If all documents had the same size, the tilt would be log_ratio / size.
        log_ratio = (
            F.when(target == 0, -math.inf)
            .when(target >= self._cap * F.col("source_size"), math.inf)
            .otherwise(F.log(target / F.col("source_size")))
        )
        bounds = [
            log_ratio / F.greatest(size, F.lit(1)) for size in ("shortest", "longest")
        ]
        state = sources.withColumns(
            {"tilt": bounds[1], "low": F.least(*bounds), "high": F.greatest(*bounds)}
        ).drop("shortest", "longest")
        state_columns = state.columns

        while True:
            with_rates = null_safe_join(histogram, state, ["source"]).withColumn(
                "rate", self._rate()
            )
            is_uncapped = F.col("rate") < self._cap
            curvature = F.when(is_uncapped, tokens * F.col("rate") * F.col("size"))
            state = checkpoint(
                with_rates.groupBy(*state_columns).agg(
                    (F.sum(tokens * F.col("rate")) - target).alias("gradient"),
                    F.sum(curvature).alias("hessian"),
                )
            )
            midpoint = (low + high) / 2
            unconverged = (
                (F.abs(gradient) > _TOLERANCE * target)
                & (low < midpoint)
                & (midpoint < high)
            )
            if state.filter(unconverged).isEmpty():
                return state.select(state_columns).drop("low", "high")
            state = state.withColumn("unsolved", unconverged).withColumns(
                {
                    "low": F.when(gradient < 0, tilt).otherwise(low),
                    "high": F.when(gradient > 0, tilt).otherwise(high),
                }
            )
            newton = tilt - F.try_divide(gradient, F.col("hessian"))
            candidate_tilt = F.when((low < newton) & (newton < high), newton).otherwise(
                midpoint
            )
            next_tilt = F.when(F.col("unsolved"), candidate_tilt).otherwise(tilt)
            state = state.withColumn("tilt", next_tilt).select(state_columns)

    def _ranked(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        """Add ``rate`` and the ``rank`` used for rounding up, which is null for integer rates."""
        joined = lookup(
            df, sources, ["source"], weight=F.col("source_rows"), stored=True
        )
        fraction = F.col("rate") - F.floor("rate")
        draw = F.col("draw")
        odds_ratio = F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)
        return joined.withColumn("rate", self._rate()).withColumn("rank", odds_ratio)

    def _with_cutoffs(self, sources: DataFrame) -> DataFrame:
        """Add ``cutoff``, the last rank to round up so that a source is closest to its target."""
        ranked = self._ranked(self._sizes, sources)
        floor_total = F.sum(F.floor("rate") * F.col("size"))
        shortfalls = ranked.groupBy("source").agg(
            (F.max("target") - floor_total).alias("missing")
        )
        candidates = (
            ranked.filter(F.col("rank").isNotNull())
            .groupBy("source", "rank")
            .agg(F.sum("size").alias("words"))
        )
        running_totals = with_running_total(
            candidates, ["source"], "rank", F.col("words")
        )
        cutoffs = (
            lookup(running_totals, shortfalls, ["source"])
            .filter("before + words / 2 <= missing")
            .groupBy("source")
            .agg(F.max("rank").alias("cutoff"))
        )
        return null_safe_join(sources, cutoffs, ["source"], "left")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = F.when(F.col("rank") <= F.col("cutoff"), 1).otherwise(0)
        return self._ranked(df, self._sources).withColumn(
            "copies", F.floor("rate") + extra_copy
        )
