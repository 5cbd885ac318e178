"""The status rule, control commands and result text.

The rule picks a formula from the two statuses: (1, 1) adds the values,
(0, 0) divides them, falling back to the first value itself when the divisor
is zero of either sign, and any other pair gives 0.0. Zero results are not
emitted by the fusion jobs; NaN and infinities are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control words of the gate; matching is exact (case, spaces and line
# breaks count).
START = "start"
CLOSE = "close"

BRANCH_SUM = "sum"
BRANCH_RATIO = "ratio"
BRANCH_FALLBACK = "fallback"
BRANCH_NONE = "none"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def command_flag(payload: Column | str) -> Column:
    """True for an exact start command, false for close, null for anything else."""
    p = _col(payload)
    return F.when(p == F.lit(START), F.lit(True)).when(p == F.lit(CLOSE), F.lit(False))


def status_branch(a: Column | str, b: Column | str, d: Column | str) -> Column:
    """Name of the rule branch chosen by statuses ``a``, ``b`` and divisor ``d``."""
    a, b, d = _col(a), _col(b), _col(d)
    return (F.when((a == 1) & (b == 1), F.lit(BRANCH_SUM))
            .when((a == 0) & (b == 0) & (d != 0.0), F.lit(BRANCH_RATIO))
            .when((a == 0) & (b == 0), F.lit(BRANCH_FALLBACK))
            .otherwise(F.lit(BRANCH_NONE)))


def value_sum(c: Column | str, d: Column | str) -> Column:
    """The (1, 1) formula."""
    return _col(c) + _col(d)


def guarded_ratio(c: Column | str, d: Column | str) -> Column:
    """The (0, 0) formula: ``c / d``, or ``c`` itself when ``d`` is zero (either sign)."""
    c, d = _col(c), _col(d)
    return F.when(d != 0.0, c / d).otherwise(c)


def status_result(a: Column | str, b: Column | str, c: Column | str, d: Column | str) -> Column:
    """The rule's double result for parsed statuses and values."""
    a, b, c, d = _col(a), _col(b), _col(c), _col(d)
    return (F.when((a == 1) & (b == 1), value_sum(c, d))
            .when((a == 0) & (b == 0), guarded_ratio(c, d))
            .otherwise(F.lit(0.0)))


def result_text(x: Column | str) -> Column:
    """A double as published on the control topic (``5.0``, ``1.0E7``, ``NaN``, ``Infinity``)."""
    return _col(x).cast("string")
