"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and works unchanged on batch and streaming DataFrames.

Spark orders NaN above every number, so ``NaN > x`` is true; every threshold
test below guards against NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.schema import DUMMY_TYPES, HIGH_VALUE_THRESHOLD, TRANSACTION_TYPES


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values are kept."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def above(c: str | Column, threshold: float | Column) -> Column:
    """1 when the value is strictly above ``threshold``; null and NaN give 0."""
    c = col_(c)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(is_number(c) & (c > t), 1).otherwise(0)


def origin_balance_diff() -> Column:
    return F.col("oldbalanceOrg") - F.col("newbalanceOrig")


def dest_balance_diff() -> Column:
    return F.col("newbalanceDest") - F.col("oldbalanceDest")


def amount_balance_ratio() -> Column:
    """amount / (oldbalanceOrg + 1); null when that divisor is 0."""
    return F.try_divide(F.col("amount"), F.col("oldbalanceOrg") + F.lit(1.0))


def account_drained() -> Column:
    """1 when the sender ends at exactly 0 (even from 0); null gives 0."""
    return F.when(F.col("newbalanceOrig") == 0, 1).otherwise(0)


def high_value(threshold: float | Column = HIGH_VALUE_THRESHOLD) -> Column:
    return above("amount", threshold)


def derived_features(high_value_threshold: float | Column = HIGH_VALUE_THRESHOLD) -> dict[str, Column]:
    """The five derived risk features, by name."""
    return {
        "origin_balance_diff": origin_balance_diff(),
        "dest_balance_diff": dest_balance_diff(),
        "amount_balance_ratio": amount_balance_ratio(),
        "account_drained": account_drained(),
        "high_value_txn": high_value(high_value_threshold),
    }


def rule_flag(threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """The documented business rule: a TRANSFER strictly above ``threshold``."""
    return F.when((F.col("type") == "TRANSFER") & (above("amount", threshold) == 1), 1).otherwise(0)


def known_type(c: str | Column = "type") -> Column:
    """True when the type is exactly one of the five known names."""
    return col_(c).isin(*TRANSACTION_TYPES)


def type_dummies(c: str | Column = "type", as_double: bool = True) -> dict[str, Column]:
    """Fixed 0/1 columns for the four non-base types; CASH_IN, unknown and null give zeros."""
    c = col_(c)
    one, zero = (F.lit(1.0), F.lit(0.0)) if as_double else (F.lit(1), F.lit(0))
    return {f"type_{t}": F.when(c == t, one).otherwise(zero) for t in DUMMY_TYPES}


def severity(score: str | Column = "anomaly_score", high: float = -0.8, medium: float = -0.4) -> Column:
    """HIGH below ``high``, MEDIUM below ``medium``, else LOW; both cuts strict."""
    s = col_(score)
    return F.when(s < high, "HIGH").when(s < medium, "MEDIUM").otherwise("LOW")


def unit_hash(seed: int | str, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) fixed by the seed and the given key columns.

    It depends on values only, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(str(seed)), *[col_(c) for c in cols])
    # Keep 52 bits so the quotient is exact in a double.
    return F.shiftrightunsigned(h, 12).cast("double") / F.lit(float(1 << 52))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
