"""Next year's cutoffs, from what a course and its seat categories have in common
with others.

A cutoff is taken as the course's strength times the category's level: a course
that closes at half the usual rank in most categories does so in the others too.
The forecast lies between that product and the course's own median in the
category, nearer to the latter the more years stand behind it. Medians keep
single mistyped cells out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.chances import yearly_cutoffs
from rankwise.operators.prepare import clean_lines, reject_reason
from rankwise.functions.text import strip_ws
from rankwise.session import new_path, stored
from rankwise.sources.sheets import KEY_COLUMNS

PRIOR_YEARS = 3  # the product counts as much as so many years of the course's own


def _middle(column: F.Column | str) -> F.Column:
    """Median over many rows in bounded memory, off by a ten-thousandth of them at
    most."""
    return F.percentile_approx(column, 0.5, 10_000)


def forecast_cutoffs(raw: DataFrame, prior_years: float = PRIOR_YEARS) -> DataFrame:
    """The coming year's cutoff for every course of the sheets and every category
    with any cutoff: (college, branch, location, cet_code, category, forecast).

    A course without any cutoff gets the category's level. Infinite cutoffs are
    ignored. Sheets without cutoffs give no rows."""
    cutoffs = F.array_sort(F.filter(F.col("history")["cutoff"], lambda cutoff: F.abs(cutoff) < float("inf")))
    own = yearly_cutoffs(raw).select(*KEY_COLUMNS, "category", cutoffs.alias("cutoffs")).where(F.size("cutoffs") > 0).select(
        *KEY_COLUMNS, "category", F.size("cutoffs").alias("years"),
        F.expr("(cutoffs[(size(cutoffs) - 1) div 2] + cutoffs[size(cutoffs) div 2]) / 2").alias("usual"),
    )
    lines = clean_lines(raw, []).where(reject_reason().isNull()).withColumn("college", strip_ws("college"))
    # One row for each course, stored, as the medians below read it several times.
    known = own.groupBy(*KEY_COLUMNS).agg(F.collect_list(F.struct("category", "years", "usual")).alias("own"))
    courses = lines.select(*KEY_COLUMNS).distinct().join(known, list(KEY_COLUMNS), "left")
    courses = stored(courses, new_path(raw.sparkSession, "usual-cutoffs"))

    # A row for each of the 24 categories, and the same as one row.
    levels = courses.select(F.inline("own")).groupBy("category").agg(_middle("usual").alias("level"))
    by_category = levels.agg(F.map_from_entries(F.collect_list(F.struct("category", "level"))).alias("levels"))

    def relative(cell: F.Column) -> F.Column:
        level = F.try_element_at("levels", cell["category"])
        return F.when(level > 0, cell["usual"] / level)

    ordered = courses.join(F.broadcast(by_category), F.lit(True)).withColumn("_r", F.array_sort(F.filter(F.transform("own", relative), F.isnotnull)))
    middle = F.expr("(_r[(size(_r) - 1) div 2] + _r[size(_r) div 2]) / 2")
    rated = ordered.select(*KEY_COLUMNS, "own", F.when(F.size("_r") > 0, middle).alias("strength"))
    factor = F.when(F.col("strength") > 0, F.col("usual") / F.col("strength"))
    factors = rated.select("strength", F.inline("own")).groupBy("category").agg(_middle(factor).alias("factor"))
    table = levels.join(factors, "category").agg(F.collect_list(F.struct("category", "level", "factor")).alias("categories"))  # one row

    asked = rated.join(F.broadcast(table), F.lit(True)).select(*KEY_COLUMNS, "own", "strength", F.inline("categories"))
    cell = F.get(F.filter("own", lambda cell: cell["category"] == F.col("category")), F.lit(0))
    product = F.coalesce(F.col("strength") * F.col("factor"), F.col("level"))
    blend = (cell["years"] * cell["usual"] + prior_years * product) / (cell["years"] + prior_years)
    return asked.select(*KEY_COLUMNS, "category", F.coalesce(blend, product).alias("forecast"))
