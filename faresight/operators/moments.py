"""Least-squares lines from sums that can be added up.

One aggregate gives a group of rows its count, means and centred sums of squares and products. From
these alone follow the line through the rows, the error of any line on them, and the sums of several
groups together, so that new rows never need the old ones again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPE = "struct<n:bigint,mean_x:double,mean_y:double,xx:double,xy:double,yy:double,min_x:double,max_x:double>"


def moments(x: str, y: str, where: Column | None = None) -> Column:
    """The sums of the rows in which x and y are both set (and ``where`` holds), as an aggregate; means are NULL without rows."""
    use = F.col(x).isNotNull() & F.col(y).isNotNull()
    use = use if where is None else use & F.coalesce(where, F.lit(False))
    x, y = F.when(use, F.col(x).cast("double")), F.when(use, F.col(y).cast("double"))
    n = F.count(x)
    return F.struct(n.alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"), (F.var_pop(x) * n).alias("xx"), (F.covar_pop(x, y) * n).alias("xy"),
                    (F.var_pop(y) * n).alias("yy"), F.min(x).alias("min_x"), F.max(x).alias("max_x")).cast(TYPE)


def together(a: Column, b: Column) -> Column:
    """The sums of two groups of rows as one; either may be NULL or without rows."""
    n = a["n"] + b["n"]
    across = a["n"] * b["n"] / n
    dx, dy = b["mean_x"] - a["mean_x"], b["mean_y"] - a["mean_y"]
    both = F.struct(n.alias("n"), (a["mean_x"] + dx * b["n"] / n).alias("mean_x"), (a["mean_y"] + dy * b["n"] / n).alias("mean_y"),
                    (a["xx"] + b["xx"] + dx * dx * across).alias("xx"), (a["xy"] + b["xy"] + dx * dy * across).alias("xy"), (a["yy"] + b["yy"] + dy * dy * across).alias("yy"),
                    F.least(a["min_x"], b["min_x"]).alias("min_x"), F.greatest(a["max_x"], b["max_x"]).alias("max_x")).cast(TYPE)
    return F.when(F.coalesce(a["n"], F.lit(0)) == 0, b).when(F.coalesce(b["n"], F.lit(0)) == 0, a).otherwise(both)


def slope(m: Column) -> Column:
    """Slope of the least-squares line; 0 if all x are equal."""
    return F.when(m["max_x"] > m["min_x"], m["xy"] / m["xx"]).when(m["n"] > 0, F.lit(0.0))


def intercept(m: Column, slope_: Column | None = None) -> Column:
    return m["mean_y"] - (slope(m) if slope_ is None else slope_) * m["mean_x"]


def squared_error(m: Column, slope_: Column, intercept_: Column) -> Column:
    """Sum of the squared errors of a line on the rows."""
    gap = m["mean_y"] - intercept_ - slope_ * m["mean_x"]
    error = m["n"] * gap * gap + m["yy"] - 2 * slope_ * m["xy"] + slope_ * slope_ * m["xx"]
    return F.when(error < 0, 0.0).otherwise(error)  # rounding may leave an exact line just below 0


def rmse(m: Column, slope_: Column, intercept_: Column) -> Column:
    """Root mean squared error of a line on the rows; NULL without rows."""
    return F.when(m["n"] > 0, F.sqrt(squared_error(m, slope_, intercept_) / m["n"]))
