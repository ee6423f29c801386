"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Labelled documents are split into tuning and holdout sets. The tuning set determines each rule's
scale per stratum: a high quantile of its value over good documents. Candidate cutoffs are those
scales times a common margin, ordered from lenient to strict. Exact binomial tests on the holdout
set certify margins in that order until one fails to show that the combined false rejection rate of
all rules is below the limit, with a Bonferroni correction for the number of strata (Learn then
Test; Angelopoulos et al., 2021). The certified margin with the fewest holdout errors is selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.randomness import uniform
from winnowry.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from winnowry.llm.labels import get_consistent_labels
from winnowry.llm.quality_signals import quality_signals
from winnowry.llm.risk import certified_count, clopper_pearson_upper_bound
from winnowry.operators.joins import lookup
from winnowry.workspace import checkpoint, materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_MARGINS = np.exp2(np.arange(20, -5, -1) / 4)
_TUNING_FRACTION = 0.25
_SCALE_QUANTILE = 0.95
_SCALE_STEPS_PER_OCTAVE = 16
_SPLIT_SEED = 0

_CUTOFFS_SCHEMA = (
    "stratum string, cutoffs map<string, double>, margin double, holdout_good long,"
    " rejected_good long, holdout_bad long, rejected_bad long, false_rejection_bound double"
)


@dataclass(frozen=True)
class Rule:
    """A ratio of two signals that is high for low-quality text. ``floor`` is its minimum scale."""

    name: str
    numerator: str
    denominator: str
    floor: float

    def value(self) -> Column:
        """Compute the ratio from the ``signals`` column, treating a zero denominator as 1."""
        signals = F.col("signals")
        return signals[self.numerator] / F.greatest(signals[self.denominator], F.lit(1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("repeated_passages", "n_repeat_words", "n_words", 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0.15),
    Rule("digits", "n_digits", "word_chars", 0.15),
    Rule("long_words", "word_chars", "n_words", 8.0),
    Rule("short_words", "n_words", "word_chars", 0.25),
)


@dataclass(frozen=True)
class RiskPolicy:
    """Calibration target: with ``confidence``, reject less than ``max_false_rejection`` of the good
    documents that pass the base checks, in all strata simultaneously. ``stratum`` is a column name.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1 and 0 < self.confidence < 1 and self.rules
        ):
            raise ValueError(
                "need a rule, and a rate and a confidence strictly between 0 and 1"
            )


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Evaluate the quality rules on every row of ``docs`` (``doc_id``, ``text`` and the stratum).

    Returns ``doc_id``, ``stratum``, the ``signals``, ``base_failed`` (under `MIN_WORDS` words, or
    over `MAX_REPEAT_PERCENT` in repeated passages), ``broken_rules``, the stratum's
    ``false_rejection_bound`` and ``kept``. ``labels`` must have ``doc_id`` and ``quality``.

    Null and empty texts fail the base checks; long texts are not truncated. A value equal to its
    cutoff passes. Null is a valid stratum, and strata with too few labels to certify cutoffs only
    get the base checks. Duplicate rows get the same result and count once in the tests; rows with
    a null id are unlabelled. Other columns are ignored. Empty input produces empty output.
    """
    signals_df = materialize(
        _with_quality_signals(docs, policy).select("doc_id", "stratum", "signals")
    )
    evaluated_df = _evaluate_rules(
        signals_df, _calibrate_cutoffs(signals_df, labels, policy), policy
    )
    result_columns = ("base_failed", "broken_rules", "false_rejection_bound", "kept")
    return evaluated_df.select(*signals_df.columns, *result_columns)


def select_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return one row per stratum with holdout labels: its ``cutoffs`` by rule (null if none could
    be certified), the holdout counts and the resulting ``false_rejection_bound``.
    """
    signals_df = materialize(
        _with_quality_signals(docs, policy).select("doc_id", "stratum", "signals")
    )
    return _calibrate_cutoffs(signals_df, labels, policy)


def filter_by_rules(
    docs: DataFrame, cutoffs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Filter ``docs`` to rows that pass the base checks and ``cutoffs``, preserving all columns."""
    return restore_passthrough_columns(
        docs,
        _evaluate_rules(_with_quality_signals(docs, policy), cutoffs, policy).filter(
            "kept"
        ),
    )


def _with_quality_signals(docs: DataFrame, policy: RiskPolicy) -> DataFrame:
    stratum = F.col(policy.stratum).cast("string")
    return alias_passthrough_columns(
        docs, doc_id="doc_id", stratum=stratum, signals=quality_signals("text")
    )


def _fails_base_checks() -> Column:
    n_words = F.col("signals.n_words")
    n_repeat_words = F.col("signals.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _evaluate_rules(
    signals_df: DataFrame, cutoffs: DataFrame, policy: RiskPolicy
) -> DataFrame:
    stratum_cutoffs = cutoffs.select("stratum", "cutoffs", "false_rejection_bound")
    violations = [
        F.when(r.value() > F.col("cutoffs")[r.name], r.name) for r in policy.rules
    ]
    evaluated_df = lookup(
        signals_df, stratum_cutoffs, ["stratum"], "left", stored=True
    ).withColumns(
        {
            "base_failed": _fails_base_checks(),
            "broken_rules": F.array_compact(F.array(*violations)),
        }
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def _calibrate_cutoffs(
    signals_df: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    labelled_df = checkpoint(
        signals_df.filter(~_fails_base_checks())
        .distinct()
        .join(get_consistent_labels(labels), "doc_id")
    )
    is_tuning = uniform(_SPLIT_SEED, "doc_id") < _TUNING_FRACTION
    scales = (
        labelled_df.groupBy("stratum")
        .agg(
            *(
                _estimate_rule_scale(rule, is_tuning & F.col("good")).alias(rule.name)
                for rule in policy.rules
            )
        )
        .select(
            "stratum", F.array(*(rule.name for rule in policy.rules)).alias("scales")
        )
    )
    scales = checkpoint(scales)
    significance = (1 - policy.confidence) / max(scales.count(), 1)

    def violates_any_rule(margin: Column) -> Column:
        exceeds_cutoff = (
            r.value() > F.col("scales")[i] * margin for i, r in enumerate(policy.rules)
        )
        return F.array_max(F.array(*exceeds_cutoff))

    n_failed_margins = F.size(F.filter(F.lit(_MARGINS.tolist()), violates_any_rule))
    histogram = (
        lookup(labelled_df.filter(~is_tuning), scales, ["stratum"], stored=True)
        .groupBy(
            "stratum", "scales", (len(_MARGINS) - n_failed_margins).alias("passed")
        )
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(~F.col("good")).alias("n_bad"),
        )
    )

    def calibrate_stratum(counts: pa.Table) -> pa.Table:
        return _choose_margin(counts, policy, significance)

    return checkpoint(
        histogram.groupBy("stratum").applyInArrow(calibrate_stratum, _CUTOFFS_SCHEMA)
    )


def _estimate_rule_scale(rule: Rule, condition: Column) -> Column:
    """Estimate the scale quantile on a log grid, leaving a few hundred distinct values per group."""
    log_ratio = F.log2(F.greatest(rule.value() / rule.floor, F.lit(1.0)))
    step = F.percentile(
        F.when(condition, F.ceil(log_ratio * _SCALE_STEPS_PER_OCTAVE)), _SCALE_QUANTILE
    )
    return rule.floor * F.pow(2, F.coalesce(step, F.lit(0)) / _SCALE_STEPS_PER_OCTAVE)


def _choose_margin(
    counts: pa.Table, policy: RiskPolicy, significance: float
) -> pa.Table:
    """Select a stratum's best certified margin from its holdout histogram of margins passed."""
    n_passed_margins = counts["passed"].to_numpy()
    cum_good, cum_bad = (
        np.bincount(n_passed_margins, counts[name].to_numpy(), len(_MARGINS) + 1)
        .cumsum()
        .astype(np.int64)
        for name in ("n_good", "n_bad")
    )
    n_certified = certified_count(
        cum_good[:-1], cum_good[-1], policy.max_false_rejection, significance
    )
    cutoffs, margin, rejected_good, rejected_bad, upper_bound = None, None, 0, 0, 0.0
    if n_certified:
        net_errors = (cum_good - cum_bad)[:n_certified]
        # Break ties with the median margin to leave headroom on both sides for unseen documents.
        best_indices = np.flatnonzero(net_errors == net_errors.min())
        margin_idx = best_indices[(len(best_indices) - 1) // 2]
        margin, rejected_good, rejected_bad = (
            _MARGINS[margin_idx],
            cum_good[margin_idx],
            cum_bad[margin_idx],
        )
        scales = counts["scales"][0].as_py()
        cutoffs = [
            (rule.name, scale * margin) for rule, scale in zip(policy.rules, scales)
        ]
        upper_bound = clopper_pearson_upper_bound(
            rejected_good, cum_good[-1], significance
        )
    return pa.table(
        {
            "stratum": counts["stratum"][:1],
            "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
            "margin": pa.array([margin], pa.float64()),
            "holdout_good": cum_good[-1:],
            "rejected_good": [int(rejected_good)],
            "holdout_bad": cum_bad[-1:],
            "rejected_bad": [int(rejected_bad)],
            "false_rejection_bound": [upper_bound],
        }
    )
