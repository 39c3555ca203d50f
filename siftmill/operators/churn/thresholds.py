"""Choosing the probability from which a customer is flagged."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.operators.churn.metrics import (
    CONFUSION,
    DEFAULT_THRESHOLD,
    confusion_at,
    rates,
    step_confusion,
)
from siftmill.operators.groups import running_totals
from siftmill.runtime import broadcast_if_small

CHOSEN_STRATEGY = "f1_maximization"
TOP_K_MARGIN = 1e-10


@dataclass(frozen=True)
class Goals:
    """What the business asks of a threshold: a precision floor, a share to contact and the cost of errors."""

    min_precision: float = 0.7
    top_share: float = 0.2
    missed_cost: int = 100
    false_alarm_cost: int = 10

    def cost(self, fp: Column, fn: Column) -> Column:
        return self.missed_cost * fn + self.false_alarm_cost * fp


def _share_of(total: Column, share: float) -> Column:
    return F.floor(total * F.lit(Decimal(str(share))))


def _score_with_highest(merit: Column) -> Column:
    """An aggregate over a ladder: the score with the highest non-null merit, the lowest on ties."""
    return F.min(F.when(merit.isNotNull(), F.struct(-merit, "p")))["p"]


def best_f1_threshold() -> Column:
    """An aggregate over a ladder: the score at which F1 is highest, the lowest on ties."""
    return _score_with_highest(rates(*step_confusion())["f1"])


def _strategies(goals: Goals) -> dict[str, Column]:
    """Aggregates over a ladder that each choose a threshold."""
    tp, fp, fn, _ = step_confusion()
    is_precise = tp / (tp + fp) >= goals.min_precision
    k = _share_of(F.col("positives") + F.col("negatives"), goals.top_share)
    return {
        "default": F.lit(DEFAULT_THRESHOLD),
        CHOSEN_STRATEGY: best_f1_threshold(),
        "precision_constrained_recall": _score_with_highest(F.when(is_precise, tp)),
        "cost_sensitive": _score_with_highest(-goals.cost(fp, fn)),
        "top_k": F.max(F.when((k > 0) & (tp + fp >= k), F.col("p"))) - TOP_K_MARGIN,
    }


def compare_thresholds(
    ladder: DataFrame, keys: Sequence[str], goals: Goals = Goals()
) -> DataFrame:
    """Per group, the default threshold and four tuned ones, each with what it achieves.

    A strategy whose goal cannot be met has a null threshold; max_precision shows how near one gets.
    """
    strategies = _strategies(goals)
    chosen = ladder.groupBy(*keys).agg(
        F.max(rates(*step_confusion())["precision"]).alias("max_precision"),
        *(choice.alias(name) for name, choice in strategies.items()),
    )

    def outcome(name: str) -> Column:
        return F.struct(
            F.max(name).alias("threshold"), confusion_at(F.col(name)).alias("cells")
        ).alias(name)

    tp, fp, fn, tn = (F.col(f"outcome.cells.{cell}") for cell in CONFUSION)
    achieved = rates(tp, fp, fn, tn)
    return (
        ladder.join(broadcast_if_small(chosen), list(keys))
        .groupBy(*keys, "max_precision")
        .agg(*map(outcome, strategies))
        .unpivot([*keys, "max_precision"], list(strategies), "strategy", "outcome")
        .select(
            *keys,
            "strategy",
            "outcome.threshold",
            (tp + fp).alias("flagged"),
            *(
                F.when(tp.isNotNull(), achieved[name]).alias(name)
                for name in ("precision", "recall", "f1", "accuracy")
            ),
            goals.cost(fp, fn).alias("cost"),
            "max_precision",
        )
    )


def flag_highest(
    scored: DataFrame, count: int | None = None, share: float | None = None
) -> DataFrame:
    """The ``count`` or the ``share`` of rows with the highest probability, and all that tie with the last.

    The cut is found among the distinct probabilities and added as ``threshold``; the rows are not sorted.
    """
    if (count is None) == (share is None):
        raise ValueError("Give either a count or a share.")
    if not (0 < share < 1 if count is None else count > 0):
        raise ValueError("A count must be above 0, and a share between 0 and 1.")
    ladder = running_totals(
        scored.groupBy("probability").count(), [], F.desc("probability"), ["count"]
    )
    k = _share_of(F.col("total_count"), share) if count is None else F.lit(count)
    reached = F.when((k > 0) & (F.col("running_count") >= k), F.col("probability"))
    threshold, total = ladder.agg(
        F.max(reached) - TOP_K_MARGIN, F.max("total_count")
    ).first()
    if count is not None and count >= (total or 0):
        raise ValueError(
            f"The count must be below the number of scored rows, {total or 0}."
        )
    with_threshold = scored.withColumn("threshold", F.lit(threshold).cast("double"))
    return with_threshold.where(F.col("probability") >= F.col("threshold"))
