"""Exact classification metrics, all derived from one table of label counts per distinct score threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import case_when, safe_divide
from siftmill.operators.groups import with_running_totals

DEFAULT_THRESHOLD = 0.5
GOOD_AUC, FAIR_AUC = 0.8, 0.7
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
RATE_METRICS = ("accuracy", "precision", "recall", "f1")


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep the rows whose true label ``y`` is 0 or 1 and whose predicted probability ``p`` is in [0, 1]."""
    return scores_df.where(F.col("y").isin(0, 1) & F.col("p").between(0, 1))


def compute_threshold_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return label counts with one row per group and distinct score ``p``.

    ``pos`` and ``neg`` count the labels at that score, ``tp`` and ``fp`` those at or above it, and
    ``positives`` and ``negatives`` those of the whole group.
    """
    counts_df = (
        filter_valid_scores(scores_df)
        .groupBy(*keys, "p")
        .agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    )
    renames = {
        "running_pos": "tp",
        "running_neg": "fp",
        "total_pos": "positives",
        "total_neg": "negatives",
    }
    return with_running_totals(
        counts_df, keys, F.desc("p"), ["pos", "neg"]
    ).withColumnsRenamed(renames)


def roc_auc() -> Column:
    """Aggregate threshold counts into ROC AUC: the fraction of concordant positive-negative pairs, ties as half."""
    concordant_pairs = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    return F.try_divide(
        concordant_pairs, F.sum("pos").cast("double") * F.sum("neg")
    ).alias("roc_auc")


def average_precision() -> Column:
    """Aggregate threshold counts into average precision: the mean precision at each positive's score."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return F.try_divide(F.sum(precision * F.col("pos")), F.sum("pos")).alias(
        "avg_precision"
    )


def confusion_matrix_at(threshold: Column | float) -> Column:
    """Aggregate threshold counts into a struct of tp, fp, fn and tn, with scores >= ``threshold`` as positive."""
    flagged = F.col("p") >= threshold
    cells = {
        "tp": (flagged, "pos"),
        "fp": (flagged, "neg"),
        "fn": (~flagged, "pos"),
        "tn": (~flagged, "neg"),
    }
    return F.struct(
        *(
            F.sum(mask.cast("int") * F.col(label)).alias(name)
            for name, (mask, label) in cells.items()
        )
    )


def classification_rates(
    tp: Column, fp: Column, fn: Column, tn: Column
) -> dict[str, Column]:
    """Return accuracy, precision, recall and F1 for a confusion matrix. Undefined rates are 0."""
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def row_confusion_matrix() -> tuple[Column, Column, Column, Column]:
    """Return tp, fp, fn and tn for each row of the threshold counts, using its score as the threshold."""
    tp, fp = F.col("tp"), F.col("fp")
    return tp, fp, F.col("positives") - tp, F.col("negatives") - fp


def compute_curves(threshold_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the points of the ROC, precision-recall and F1 curves."""
    rates = classification_rates(*row_confusion_matrix())
    return threshold_counts_df.select(
        *keys,
        F.col("p").alias("threshold"),
        "tp",
        "fp",
        (F.col("tp") + F.col("fp")).alias("flagged"),
        rates["precision"].alias("precision"),
        rates["recall"].alias("recall"),
        safe_divide(F.col("fp"), F.col("negatives")).alias("fpr"),
        rates["f1"].alias("f1"),
    )


def evaluate_classifier(
    threshold_counts_df: DataFrame,
    keys: Sequence[str],
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each group's confusion matrix and rates at ``threshold``, ranking metrics and quality rating.

    ``f1_default`` is the F1 at the default threshold, for comparison.
    """
    auc = F.col("roc_auc")
    quality = case_when(
        [
            (auc > GOOD_AUC, "good"),
            (auc > FAIR_AUC, "fair"),
            (auc.isNotNull(), "needs improvement"),
        ]
    )
    rates = classification_rates(
        *(F.col(f"chosen.{cell}") for cell in CONFUSION_COLUMNS)
    )
    return (
        threshold_counts_df.groupBy(*keys)
        .agg(
            F.sum(F.col("pos") + F.col("neg")).alias("n"),
            F.max(F.lit(threshold)).alias("threshold"),
            confusion_matrix_at(threshold).alias("chosen"),
            confusion_matrix_at(DEFAULT_THRESHOLD).alias("usual"),
            roc_auc(),
            average_precision(),
        )
        .select(
            *keys,
            "n",
            "threshold",
            "chosen.*",
            *(rate.alias(name) for name, rate in rates.items()),
            classification_rates(
                *(F.col(f"usual.{cell}") for cell in CONFUSION_COLUMNS)
            )["f1"].alias("f1_default"),
            ((F.col("chosen.tp") + F.col("chosen.fn")) / F.col("n")).alias(
                "churn_rate"
            ),
            auc,
            "avg_precision",
            quality.alias("quality"),
        )
    )
