"""Column expressions shared by the operators."""

from driftwatch.functions.keys import sha256_key
from driftwatch.functions.minutes import minutes_between, seconds_between
from driftwatch.functions.trust import score_trust, score_trust_display, trust_columns

__all__ = [
    "sha256_key", "minutes_between", "seconds_between",
    "score_trust", "score_trust_display", "trust_columns",
]
