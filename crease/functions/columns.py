"""Column expressions over balls and player figures.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate(numerator, denominator, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale`` as a double; NULL when the denominator is 0.

    The numerator is cast to double first and the division happens before the
    scaling, matching how the reports define strike rates and economies.
    """
    ratio = F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
    return ratio * F.lit(float(scale)) if scale != 1 else ratio


def whole_overs(balls) -> Column:
    """Completed overs from a ball count, every ball counted: 11 balls are 1 over."""
    return F.floor(_c(balls) / F.lit(6)).cast("bigint")


def strip_text(column) -> Column:
    """Strip Unicode white space (newline, tab, no-break space) from both ends only."""
    return F.regexp_replace(_c(column), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


# Ball predicates. NULL stays NULL (three-valued logic), as in SQL.
def any_wicket() -> Column:
    """A wicket fell on the ball, whoever was out and of whatever kind."""
    return F.col("is_wicket") == 1


def credited_wicket() -> Column:
    """A wicket credited to the bowler: any kind except run out, kind known."""
    return (F.col("is_wicket") == 1) & F.col("dismissal_kind").isNotNull() & (
        F.col("dismissal_kind") != "run out")


def is_catch() -> Column:
    return F.col("dismissal_kind") == "caught"


def is_run_out() -> Column:
    return F.col("dismissal_kind") == "run out"


def faced() -> Column:
    """A ball the batter faced: no extra, or a leg-bye."""
    return F.col("extras_type").isNull() | (F.col("extras_type") == "legbyes")


def legal() -> Column:
    """A legal delivery: not a wide or a no-ball (no extra counts as legal)."""
    return F.coalesce(~F.col("extras_type").isin("wides", "noballs"), F.lit(True))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, 0 when none."""
    return F.count(F.when(cond, F.lit(1)))


def delivery_flags(balls):
    """Add the five boolean ball predicates as columns."""
    return (balls.withColumn("any_wicket", any_wicket())
            .withColumn("credited_wicket", credited_wicket())
            .withColumn("catch", is_catch())
            .withColumn("run_out", is_run_out())
            .withColumn("faced", faced()))


# Fantasy points per unit: a credited wicket, a run off the bat, a catch, a run-out.
POINT_WEIGHTS = {"wickets": 25, "runs": 2, "catches": 4, "runouts": 4}


def fantasy_points(wickets="wickets_taken", runs="runs_scored", catches="catches_taken",
                   runouts="runouts", weights: dict | None = None) -> Column:
    """Weighted sum of a player's match figures, a missing figure counting as 0."""
    w = dict(POINT_WEIGHTS, **(weights or {}))
    parts = [(wickets, w["wickets"]), (runs, w["runs"]), (catches, w["catches"]),
             (runouts, w["runouts"])]
    total = None
    for c, weight in parts:
        term = F.coalesce(_c(c).cast("bigint"), F.lit(0).cast("bigint")) * F.lit(weight)
        total = term if total is None else total + term
    return total.cast("bigint")


def overs_text(legal_balls) -> Column:
    """Overs as cricket writes them: 112 legal balls are '18.4'."""
    b = _c(legal_balls).cast("bigint")
    return F.concat(F.floor(b / 6).cast("string"), F.lit("."), F.pmod(b, F.lit(6)).cast("string"))
