"""Column expressions: score ladders, segment rules, shares and seeded hashing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed RFM cut-offs for the scores 5, 4, 3 and 2 (anything else scores 1).
# Recency scores high when the gap is small; frequency and basket size when large.
RECENCY_CUTS = (7.0, 14.0, 21.0, 30.0)
FREQUENCY_CUTS = (50, 30, 15, 5)
MONETARY_CUTS = (20.0, 15.0, 10.0, 5.0)

# The seven RFM segments.
SEGMENTS = ("CHAMPIONS", "LOYAL", "PROMISING", "POTENTIAL", "AT_RISK", "NEED_ATTENTION", "HIBERNATING")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_ladder(value: str | Column, cuts: Sequence[float], higher_is_better: bool = True,
                 scores: Sequence[int] = (5, 4, 3, 2), default: int = 1) -> Column:
    """First matching cut gives its score: ``value >= cut`` (or ``<=`` when
    smaller is better), tried from the best score down; no match gives ``default``.
    A null value matches nothing."""
    v = col(value)
    expr = None
    for cut, score in zip(cuts, scores):
        cond = v >= F.lit(cut) if higher_is_better else v <= F.lit(cut)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(default)).cast("int")


def rfm_segment(r: str | Column, f: str | Column, m: str | Column) -> Column:
    """Segment from the three scores, first match wins.  M matters only for CHAMPIONS,
    and POTENTIAL is exactly the users with R = 3."""
    r, f, m = col(r), col(f), col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "CHAMPIONS")
            .when((r >= 4) & (f >= 3), "LOYAL")
            .when(r >= 4, "PROMISING")
            .when((r <= 2) & (f >= 4), "AT_RISK")
            .when((r <= 2) & (f >= 3), "NEED_ATTENTION")
            .when(r <= 2, "HIBERNATING")
            .otherwise("POTENTIAL"))


def time_of_day(mean_hour: str | Column) -> Column:
    """MORNING before 10:00, AFTERNOON before 17:00, else EVENING (by the mean hour)."""
    h = col(mean_hour)
    return F.when(h < 10, "MORNING").when(h < 17, "AFTERNOON").otherwise("EVENING")


def day_type(mean_dow: str | Column) -> Column:
    """WEEKDAY when the mean day of week (Sunday = 0) is below 5, else WEEKEND."""
    return F.when(col(mean_dow) < 5, "WEEKDAY").otherwise("WEEKEND")


def activity_level(orders: str | Column) -> Column:
    o = col(orders)
    return (F.when(o >= 20, "VERY_ACTIVE").when(o >= 10, "ACTIVE")
            .when(o >= 5, "MODERATE").otherwise("LOW"))


def ratio(num: str | Column, den: str | Column, zero: float | None = 0.0) -> Column:
    """``num / den`` as a double; a zero denominator gives ``zero`` instead of an
    ANSI division error.  A null operand stays null."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d == 0, F.lit(zero).cast("double")).otherwise(n / d)


def pct(num: str | Column, den: str | Column) -> Column:
    """Percentage ``100 * num / den``; 0 when the denominator is 0."""
    return ratio(col(num) * F.lit(100.0), den)


def hash_unit(seed: int, salt: str, *keys: str | Column) -> Column:
    """Deterministic pseudo-random number in [0, 1) for a row key.

    The first 32 bits of ``md5('<seed>:<salt>:<key>')``, divided by 2^32.  Null
    key parts hash as the text ``null``, so a null key is one value.  Different
    salts give independent draws for the same key; the draw does not depend on
    partitioning, so reruns pick the same rows.
    """
    parts = [F.coalesce(col(k).cast("string"), F.lit("null")) for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *parts)
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return bits.cast("double") / F.lit(4294967296.0)


def keep_with_probability(fraction: float, seed: int, salt: str, *keys: str | Column) -> Column:
    """True for a row with probability ``fraction``, decided by ``hash_unit``."""
    return hash_unit(seed, salt, *keys) < F.lit(float(fraction))
