"""Trust scoring from the 90th percentile of drift.

A route or stop whose estimates drift little at the 90th percentile earns a
high score. Score is ``100 - 9 × p90`` (p90 in minutes) rounded half-up and
kept within 10..100; the suggested buffer is ``ceil(p90)`` minutes; labels and
rider guidance follow the 2- and 5-minute thresholds.

The p90 is taken as a 6-place decimal before scoring, as SQL engines compute
``seconds / 60.0``; with doubles, p90 values such as 10 or 70 seconds would
round one point higher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Drift thresholds in minutes for the trust bands.
HIGH_TRUST_MAX_P90 = 2.0
MEDIUM_TRUST_MAX_P90 = 5.0

# Trust labels and rider guidance, from most to least trusted.
TRUST_LABELS = ["High trust", "Medium trust", "Low trust"]
GUIDANCE = ["Safe to trust", "Keep checking", "Add buffer"]

# Display colours of the three trust bands (green, amber, red).
BAND_COLORS = ["#16a34a", "#f59e0b", "#ef4444"]


def _band(p90: Column, values: list[str]) -> Column:
    return (
        F.when(p90.isNull(), F.lit(None).cast("string"))
        .when(p90 <= HIGH_TRUST_MAX_P90, F.lit(values[0]))
        .when(p90 <= MEDIUM_TRUST_MAX_P90, F.lit(values[1]))
        .otherwise(F.lit(values[2]))
    )


def trust_columns(p90: Column) -> dict[str, Column]:
    """Score, buffer, label and guidance expressions for a p90 column (minutes)."""
    p90_dec = p90.cast("decimal(27,6)")
    raw_score = F.round(F.lit(100) - p90_dec * F.lit(9), 0).cast("int")
    score = F.when(p90.isNull(), F.lit(None).cast("int")).otherwise(
        F.greatest(F.lit(10), F.least(F.lit(100), raw_score)))
    buffer = F.ceil(p90_dec).cast("int")
    return {
        "eta_trust_score": score,
        "suggested_buffer_minutes": buffer,
        "eta_trust_label": _band(p90, TRUST_LABELS),
        "student_guidance": _band(p90, GUIDANCE),
    }


def score_trust(df: DataFrame, p90_col: str = "p90_drift_minutes",
                with_guidance: bool = True) -> DataFrame:
    """Add ``eta_trust_score``, ``suggested_buffer_minutes``, ``eta_trust_label``
    and (optionally) ``student_guidance`` from a p90 drift column in minutes.
    A null p90 gives null trust columns."""
    cols = trust_columns(F.col(p90_col))
    if not with_guidance:
        cols.pop("student_guidance")
    return df.withColumns(cols)


def score_trust_display(df: DataFrame, p90_col: str = "p90_drift_minutes") -> DataFrame:
    """Display variant for report cards: score rounded half-to-even on doubles,
    a buffer of at least one minute, the trust label and its band colour."""
    p90 = F.col(p90_col)
    score = F.greatest(F.lit(10), F.least(F.lit(100), F.bround(F.lit(100.0) - p90 * 9, 0).cast("int")))
    return df.withColumns({
        "display_trust_score": F.when(p90.isNull(), F.lit(None).cast("int")).otherwise(score),
        "display_buffer_minutes": F.when(p90.isNull(), F.lit(None).cast("int")).otherwise(
            F.greatest(F.lit(1), F.ceil(p90).cast("int"))),
        "display_trust_label": _band(p90, TRUST_LABELS),
        "display_color": _band(p90, BAND_COLORS),
    })
