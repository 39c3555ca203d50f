"""Select the drift detections that trigger retraining: the first, then the first after each one-day cooldown.

The rule is sequential, and detections may be heavily skewed toward one model. However, a trigger is
either the first detection in its minute, or follows a trigger in the same minute of the previous day.
Detections are therefore partitioned by minute of day and pruned in parallel to a candidate set whose
size is bounded by the number of days. The sequential rule is then applied to those candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftmill.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    period_index,
)
from siftmill.runtime import broadcast_if_small

DETECTION_SCHEMA = "model_name string, log_id bigint, micros bigint"


def _cooldown_mask(timestamps: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted timestamps reachable from ``indices`` by repeatedly skipping past the cooldown."""
    visited = np.zeros(len(timestamps) + 1, bool)
    visited[-1] = True
    while len(indices):
        visited[indices] = True
        next_indices = np.searchsorted(
            timestamps,
            timestamps[indices] + SECONDS_PER_DAY * MICROS_PER_SECOND,
            "right",
        )
        indices = next_indices[~visited[next_indices]]
    return visited[:-1]


def _select_trigger_candidates(detections: pa.Table) -> pa.Table:
    sorted_detections = detections.drop_columns("lane").sort_by("micros")
    timestamps = sorted_detections["micros"].to_numpy()
    _, first_of_minute = np.unique(
        timestamps // (SECONDS_PER_MINUTE * MICROS_PER_SECOND), return_index=True
    )
    return sorted_detections.filter(_cooldown_mask(timestamps, first_of_minute))


def _select_triggers(candidates: pa.Table) -> pa.Table:
    sorted_candidates = candidates.sort_by("micros")
    return sorted_candidates.filter(
        _cooldown_mask(sorted_candidates["micros"].to_numpy(), np.array([0]))
    )


def find_triggers(detections: DataFrame) -> DataFrame:
    """Find the triggers among (model_name, log_id, ts) detections and count the detections each one suppressed."""
    micros = F.col("micros")
    with_micros = detections.select(
        "model_name", "log_id", "ts", F.unix_micros("ts").alias("micros")
    )
    minute_of_day = F.pmod(
        period_index(F.col("ts"), SECONDS_PER_MINUTE),
        F.lit(SECONDS_PER_DAY // SECONDS_PER_MINUTE),
    )
    model_window = Window.partitionBy("model_name").orderBy("micros")
    triggers = (
        with_micros.groupBy("model_name", "micros", minute_of_day.alias("lane"))
        .agg(F.min("log_id").alias("log_id"))
        .groupBy("model_name", "lane")
        .applyInArrow(_select_trigger_candidates, DETECTION_SCHEMA)
        .groupBy("model_name")
        .applyInArrow(_select_triggers, DETECTION_SCHEMA)
        .select(
            "model_name",
            F.row_number().over(model_window).alias("trigger_no"),
            "log_id",
            F.timestamp_micros(micros).alias("ts"),
        )
    )
    # A cooldown spans parts of the trigger's day and the next, so each detection joins to at most two triggers.
    day = period_index(F.col("ts"), SECONDS_PER_DAY)
    cooldown_start = F.unix_micros("ts")
    cooldowns = triggers.withColumn("day", F.explode(F.array(day, day + 1)))
    return (
        with_micros.select("model_name", day.alias("day"), micros)
        .join(broadcast_if_small(cooldowns), ["model_name", "day"])
        .where(
            micros.between(
                cooldown_start, cooldown_start + SECONDS_PER_DAY * MICROS_PER_SECOND
            )
        )
        .groupBy(*triggers.columns)
        .agg((F.count("*") - 1).alias("suppressed"))
    )


def recompute_triggers(
    triggers: DataFrame, detections: DataFrame, new_detections: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``triggers`` after ``new_detections`` have been added to ``detections``.

    Each model's triggers are recomputed from its last trigger before its earliest new detection. Adding
    detections never reduces the number of triggers, so the upsert leaves no stale rows.
    """
    earliest_new = new_detections.groupBy("model_name").agg(
        F.min("ts").alias("earliest")
    )
    prior_trigger = F.when(
        F.col("ts") < F.col("earliest"), F.struct("trigger_no", "ts")
    )
    restart_points = broadcast_if_small(
        earliest_new.join(triggers, "model_name", "left")
        .groupBy("model_name")
        .agg(
            F.coalesce(F.max(prior_trigger).ts, F.min("earliest")).alias("since"),
            F.coalesce(F.max(prior_trigger).trigger_no - 1, F.lit(0)).alias(
                "earlier_triggers"
            ),
        )
    )
    # A literal lower bound is pushed down to the scan, so a micro-batch does not read the full history.
    min_ts = F.timestamp_micros(
        F.lit(restart_points.agg(F.min(F.unix_micros("since"))).first()[0] or 0)
    )
    recent = (
        detections.where(F.col("ts") >= min_ts)
        .join(restart_points, "model_name")
        .where(F.col("ts") >= F.col("since"))
    )
    recomputed = find_triggers(recent).join(restart_points, "model_name")
    return recomputed.withColumn(
        "trigger_no", F.col("trigger_no") + F.col("earlier_triggers")
    ).select(*triggers.columns)
