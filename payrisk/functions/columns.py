"""Row-level feature expressions.

Each function returns a ``Column`` built from Spark's built-in expressions, so the
features compile into whole-stage code and never leave the JVM.  A NULL operand gives
a NULL result rather than 0.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from payrisk.schema import EPOCH, PAYMENT_TYPES, STEPS_PER_DAY


def flag(cond: Column) -> Column:
    """1 / 0 / NULL integer flag for a boolean condition."""
    return cond.cast("int")


def is_renewal(type_col: str = "type") -> Column:
    """1 when the type is exactly PAYMENT (case and spaces matter)."""
    return flag(F.col(type_col) == F.lit("PAYMENT"))


def delta(new_col: str, old_col: str) -> Column:
    """Signed balance change, new minus old."""
    return F.col(new_col) - F.col(old_col)


def is_weekend(step_col: str = "step", steps_per_day: int = 1) -> Column:
    """1 when the day index modulo 7 is 5 or 6.

    The remainder takes the sign of the dividend (SQL ``%``), so negative steps never
    count as a weekend.  With the default ``steps_per_day=1`` every step is a day, as
    the silver layer has always defined it; pass 24 for a calendar day of hourly steps.
    """
    day = F.col(step_col) if steps_per_day == 1 else F.floor(F.col(step_col) / steps_per_day)
    return flag((day % 7).isin(5, 6))


def is_zero(col: str) -> Column:
    return flag(F.col(col) == F.lit(0.0))


def close_to(amount_col: str, delta_col: Column, tolerance: float = 1.0) -> Column:
    """1 when |amount - delta| <= tolerance, both ends inclusive."""
    return flag(F.abs(F.col(amount_col) - delta_col) <= F.lit(tolerance))


def log1p_amount(amount_col: str = "amount") -> Column:
    """ln(1 + amount); NULL (never an error) when amount <= -1."""
    a = F.col(amount_col)
    return F.when(a > F.lit(-1.0), F.log1p(a))


def ratio_to_balance(amount_col: str, balance_col: str) -> Column:
    """amount / (balance + 1); NULL when the denominator is 0, so a balance of -1 never fails."""
    return F.try_divide(F.col(amount_col), F.col(balance_col) + F.lit(1.0))


def type_indicators(type_col: str = "type", types: list[str] | None = None) -> dict[str, Column]:
    """Fixed one-hot columns ``type_<T>``; unknown values give all zeros, NULL gives all NULL."""
    return {f"type_{t}": flag(F.col(type_col) == F.lit(t)) for t in (types or PAYMENT_TYPES)}


def day_of_step(step: str | Column = "step") -> Column:
    """1-based calendar day of an hourly step: floor((step - 1) / 24) + 1."""
    c = F.col(step) if isinstance(step, str) else step
    return (F.floor((c - 1) / STEPS_PER_DAY) + 1).cast("int")


def step_end(step_col: str = "step") -> Column:
    """End of the step's hour as a timestamp without time zone."""
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.col(step_col), F.lit(0), F.lit(0)
    )


def start_of_hour(col: str) -> Column:
    """The hour of a timestamp without time zone, whatever the session's time zone is."""
    at = F.col(col)
    return at - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.extract(F.lit("SECOND"), at))


def exact_units(amount: Column, scale: int = 2) -> Column:
    """An amount in whole smallest units, or NULL where it is NaN, infinite or beyond 2^52."""
    units = F.round(amount * F.lit(float(10 ** scale)))
    return F.when(F.abs(units) < float(2 ** 52), units.cast("long"))


def other_amount(amount: Column, scale: int = 2) -> Column:
    """The amounts that :func:`exact_units` leaves out; they are summed as doubles."""
    return F.when(amount.isNotNull() & exact_units(amount, scale).isNull(), amount)


def units_to_money(units: Column, other: Column, scale: int = 2) -> Column:
    """A sum of money from its exact part in units and the sum of other amounts."""
    exact = units / F.lit(float(10 ** scale))
    return F.when(other.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + other)


def money_sum(col: str | Column, scale: int = 2) -> Column:
    """Exact sum of money amounts held as doubles with ``scale`` decimal places.

    Amounts are summed as integers of the smallest unit, so the result is the correctly
    rounded exact sum and does not depend on partitioning or summation order.  NaN and
    infinite amounts give a NaN or infinite sum.
    """
    c = F.col(col) if isinstance(col, str) else col
    return units_to_money(F.sum(exact_units(c, scale)), F.sum(other_amount(c, scale)), scale)
