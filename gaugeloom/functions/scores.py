"""Column expressions that map anomaly scores to risk bands, alerts and operator states."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeloom.domain import ALERT_THRESHOLD, DRIFT_THRESHOLD, SEVERITIES

BANDS = ("green", "yellow", "red")


def band(score_col: str) -> Column:
    """Return the risk gauge colour for the score."""
    green, yellow, red = BANDS
    return (
        F.when(F.col(score_col) < DRIFT_THRESHOLD, green)
        .when(F.col(score_col) < ALERT_THRESHOLD, yellow)
        .otherwise(red)
    )


def severity(score_col: str) -> Column:
    """Return the alert severity for the score."""
    return F.coalesce(
        *(
            F.when(F.col(score_col) >= min_score, name)
            for min_score, name, _ in SEVERITIES
        )
    )


def advice(score_col: str) -> Column:
    """Return the recommended action for an alert with this score."""
    return F.coalesce(
        *(
            F.when(F.col(score_col) >= min_score, action)
            for min_score, _, action in SEVERITIES
        )
    )


def reaches_threshold(score_col: str, threshold: float = ALERT_THRESHOLD) -> Column:
    """Check whether the score is at or above the threshold. False for a null score."""
    return F.coalesce(F.col(score_col) >= threshold, F.lit(False))


def is_rising_edge(
    score_col: str, prev_score_col: str, threshold: float = ALERT_THRESHOLD
) -> Column:
    """Check whether the score reaches the threshold while the previous score is below it or null."""
    return reaches_threshold(score_col, threshold) & ~reaches_threshold(
        prev_score_col, threshold
    )


def count_above(
    score_cols: Sequence[str], threshold: float = ALERT_THRESHOLD
) -> Column:
    """Count the score columns strictly above the threshold, as the persistence rule requires."""
    return sum(
        F.when(F.col(score_col) > threshold, 1).otherwise(0) for score_col in score_cols
    )


def operator_state(score_col: str, prev_score_col: str) -> Column:
    """Derive the operator-facing alert state from the current and previous scores."""
    return (
        F.when(
            reaches_threshold(score_col) & reaches_threshold(prev_score_col),
            "persistent",
        )
        .when(reaches_threshold(score_col), "confirmed")
        .when(reaches_threshold(prev_score_col), "settled")
        .when(F.col(score_col) >= DRIFT_THRESHOLD, "drift")
        .otherwise("normal")
    )
