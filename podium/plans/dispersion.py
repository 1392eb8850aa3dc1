"""How widely athletes' age, height and weight spread, per edition and sex.

Every group's values become a histogram, exact in hundredths. Its size is
bounded by the different values, not by the entries, so quartiles of groups of
any size come from one window over histograms, and sums stay whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.numbers import hundredths
from podium.plans.model import MODEL_CTES_SQL, Model

MEASURES = ("age", "height", "weight")
GROUP = ("measure", "year", "season", "sex")


def value_histogram(m: Model) -> DataFrame:
    """Entries per group and value in hundredths (measure, year, season, sex,
    value, k). Entries are counted per athlete before the athlete is joined."""
    entries = m.participation.groupBy("athlete_id", "year", "season").agg(F.count(F.lit(1)).alias("_k"))
    known = entries.join(m.dim("athlete").select("athlete_id", "sex", *MEASURES), "athlete_id")
    values = F.array(*[F.struct(F.lit(c).alias("measure"), hundredths(F.col(c)).alias("value")) for c in MEASURES])
    long = known.select("year", "season", "sex", "_k", F.inline(values)).where(F.col("value").isNotNull())
    return long.groupBy(*GROUP, "value").agg(F.sum("_k").alias("k"))


def measure_dispersion(m: Model) -> DataFrame:
    """Size, mean, standard deviation, quartiles and extremes of every group with
    a known value. NULL years, seasons and sexes are groups of their own.

    The first and third quartile are the smallest values with a quarter and
    three quarters of the group at or below them; the median of an even number
    of values is the mean of the middle two.
    """
    group = Window.partitionBy(*GROUP)
    upto = F.sum("k").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = value_histogram(m).withColumn("upto", upto).withColumn("n", F.sum("k").over(group))

    def at_rank(reached: Column) -> Column:
        return F.min(F.when(reached, F.col("value")))

    exact = F.col("value").cast("decimal(12,0)")
    spread = ranked.groupBy(*GROUP, "n").agg(
        F.sum(F.col("value") * F.col("k")).alias("s"),
        F.sum(exact * exact * F.col("k")).alias("squares"),
        F.min("value").alias("minimum"),
        at_rank(F.col("upto") * 4 >= F.col("n")).alias("q1"),
        at_rank(F.col("upto") * 2 >= F.col("n")).alias("low"),
        at_rank(F.col("upto") * 2 >= F.col("n") + 1).alias("high"),
        at_rank(F.col("upto") * 4 >= F.col("n") * 3).alias("q3"),
        F.max("value").alias("maximum"),
    )
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    # n * squares - s * s is 0 exactly when all values are equal.
    deviation = F.sqrt((whole("n") * F.col("squares") - whole("s") * whole("s")).cast("double")) / F.col("n")
    return spread.select(
        *GROUP,
        "n",
        (F.col("s") / F.col("n") / 100).alias("mean"),
        (deviation / 100).alias("stddev"),
        (F.col("minimum") / 100).alias("minimum"),
        (F.col("q1") / 100).alias("q1"),
        ((F.col("low") + F.col("high")) / 200).alias("median"),
        (F.col("q3") / 100).alias("q3"),
        (F.col("maximum") / 100).alias("maximum"),
    )


# Equivalent SQL (DuckDB), on the values themselves.
MEASURE_DISPERSION_SQL = MODEL_CTES_SQL + """
, long AS (
    SELECT measure, year, season, sex, v::DOUBLE AS v FROM (
        SELECT p.year, p.season, a.sex, unnest(['age', 'height', 'weight']) AS measure,
            unnest([a.age::DECIMAL(7,2), a.height::DECIMAL(7,2), a.weight::DECIMAL(7,2)]) AS v
        FROM participation p JOIN athlete a USING (athlete_id))
    WHERE v IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY measure, year, season, sex ORDER BY v) AS r,
        count(*) OVER (PARTITION BY measure, year, season, sex) AS n
    FROM long
)
SELECT measure, year, season, sex, n, avg(v) AS mean, stddev_pop(v) AS stddev, min(v) AS minimum,
    min(v) FILTER (WHERE 4 * r >= n) AS q1, median(v) AS median, min(v) FILTER (WHERE 4 * r >= 3 * n) AS q3, max(v) AS maximum
FROM ranked GROUP BY measure, year, season, sex, n
"""
