"""Descriptive statistics: top athletes and the report on one edition.

Means are weighted by entries. Rounded means are computed exactly from
integer sums in hundredths (see :func:`podium.functions.numbers.half_up_mean_2`).
Weight ranks and medians use the bounded value domain of ``decimal(5,2)``:
a histogram of distinct weights replaces a global sort, so any rank of a
series of any length is found from at most 200,000 histogram rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.numbers import half_up_mean_2, hundredths
from podium.operators.rows import top_k
from podium.plans.medals import leading_country, with_country
from podium.plans.model import MODEL_CTES_SQL, Model

TOP_ATHLETES = 20
TOP_COUNTRIES = 10
TOP_MEDAL_COUNTRIES = 15
MEDAL_YEARS = (1992, 2016)


@dataclass(frozen=True)
class Edition:
    year: int = 1984
    season: str = "Summer"


def edition_entries(m: Model, edition: Edition) -> DataFrame:
    """Entries of one edition. The fact table is stored by edition, so this
    filter prunes folders at the scan."""
    return m.participation.where((F.col("year") == edition.year) & (F.col("season") == edition.season))


def _athletes(m: Model) -> DataFrame:
    return m.dim("athlete")


def top_athletes(m: Model, k: int = TOP_ATHLETES) -> DataFrame:
    """The k (athlete, sport) pairs with the most entries, with the athletes'
    attributes. Ties go to the smaller athlete_id, then sport (NULL last)."""
    counted = m.participation.groupBy("athlete_id", "sport").agg(F.count(F.lit(1)).alias("n_entries"))
    order = [F.desc("n_entries"), F.asc_nulls_last("athlete_id"), F.asc_nulls_last("sport")]
    best = top_k(counted, k, order)
    joined = best.join(_athletes(m), "athlete_id")
    return joined.select("athlete_id", "name", "sex", "age", "height", "weight", "sport", "n_entries").orderBy(*order)


def _top_athletes_by_entries(entries: DataFrame, k: int) -> DataFrame:
    counted = entries.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n_entries"))
    return top_k(counted, k, [F.desc("n_entries"), F.asc_nulls_last("athlete_id")])


def top_athletes_sex_share(m: Model, k: int = TOP_ATHLETES) -> DataFrame:
    """Percentage of each sex among the k athletes with the most entries,
    always divided by k (sex, pct)."""
    best = _top_athletes_by_entries(m.participation, k)
    sexed = best.join(_athletes(m).select("athlete_id", "sex"), "athlete_id", "left")
    counted = sexed.groupBy("sex").agg(F.count(F.lit(1)).alias("_n"))
    return counted.select("sex", (F.col("_n").cast("double") / F.lit(float(k)) * F.lit(100.0)).alias("pct"))


def top_athletes_mean_height(m: Model, k: int = TOP_ATHLETES) -> DataFrame:
    """Unrounded mean height of the k athletes with a known height who have the
    most entries (mean_height)."""
    counted = m.participation.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n_entries"))
    tall = counted.join(_athletes(m).where(F.col("height").isNotNull()).select("athlete_id", "height"), "athlete_id")
    best = top_k(tall, k, [F.desc("n_entries"), F.asc_nulls_last("athlete_id")])
    return best.agg(F.avg("height").cast("double").alias("mean_height"))


def per_athlete_counts(entries: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Entries and medal entries per athlete (and ``keys``): the fact reduced
    before it meets the athlete dimension, so a prolific athlete crosses the
    join as one row per task instead of one per entry."""
    return entries.groupBy(*keys, "athlete_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("medal").alias("_nm")
    )


def age_summary_by_country(m: Model, edition: Edition = Edition()) -> DataFrame:
    """Per country at one edition: mean of the athletes' ages to two places,
    entries (NULL ages included), youngest and oldest
    (country, mean_age, n_entries, min_age, max_age)."""
    counted = per_athlete_counts(with_country(m, edition_entries(m, edition)), ["country"])
    aged = counted.join(_athletes(m).select("athlete_id", "age"), "athlete_id")
    known = F.col("age").isNotNull()
    summary = aged.groupBy("country").agg(
        F.sum(hundredths(F.col("age")) * F.col("_n")).alias("_s"),
        F.sum(F.when(known, F.col("_n")).otherwise(0)).alias("_k"),
        F.sum("_n").alias("n_entries"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    return summary.select(
        "country",
        half_up_mean_2(F.col("_s"), F.col("_k")).alias("mean_age"),
        F.col("n_entries").cast("bigint").alias("n_entries"),
        "min_age",
        "max_age",
    ).orderBy(F.asc_nulls_last("country"))


def top_countries_by_entries(m: Model, edition: Edition = Edition(), k: int = TOP_COUNTRIES) -> DataFrame:
    """The k countries with the most entries at one edition (country, n_entries)."""
    counted = with_country(m, edition_entries(m, edition)).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_entries")
    )
    return top_k(counted, k, [F.desc("n_entries"), F.asc_nulls_last("country")])


def modal_country(m: Model, edition: Edition = Edition()) -> DataFrame:
    """The non-NULL country with the most entries at one edition, the smallest
    name among ties; one row, NULL when there is none (country)."""
    return leading_country(with_country(m, edition_entries(m, edition)))


def modal_country_overall(m: Model) -> DataFrame:
    """The non-NULL country with the most entries over all editions (country)."""
    return leading_country(with_country(m))


def mean_age_comparison(m: Model, edition: Edition = Edition()) -> DataFrame:
    """Mean age of medal entries and of all entries at one edition, two places
    (medalists, everyone). One pass computes both."""
    counted = per_athlete_counts(edition_entries(m, edition))
    aged = counted.join(_athletes(m).where(F.col("age").isNotNull()).select("athlete_id", "age"), "athlete_id")
    age = hundredths(F.col("age"))
    sums = aged.agg(
        F.sum(age * F.col("_nm")).alias("_sm"),
        F.sum("_nm").alias("_km"),
        F.sum(age * F.col("_n")).alias("_s"),
        F.sum("_n").alias("_k"),
    )
    return sums.select(
        half_up_mean_2(F.col("_sm"), F.coalesce(F.col("_km"), F.lit(0))).alias("medalists"),
        half_up_mean_2(F.col("_s"), F.coalesce(F.col("_k"), F.lit(0))).alias("everyone"),
    )


def mean_weight_comparison(m: Model, edition: Edition = Edition()) -> DataFrame:
    """Per athlete sex at one edition: mean weight of medal entries and of all
    entries, two places (sex, medalists, everyone)."""
    counted = per_athlete_counts(edition_entries(m, edition))
    weighed = counted.join(_athletes(m).select("athlete_id", "sex", "weight"), "athlete_id")
    weight = hundredths(F.col("weight"))
    known = F.col("weight").isNotNull()
    sums = weighed.groupBy("sex").agg(
        F.sum(weight * F.col("_nm")).alias("_sm"),
        F.sum(F.when(known, F.col("_nm")).otherwise(0)).alias("_km"),
        F.sum(weight * F.col("_n")).alias("_s"),
        F.sum(F.when(known, F.col("_n")).otherwise(0)).alias("_k"),
    )
    return sums.select(
        "sex",
        half_up_mean_2(F.col("_sm"), F.col("_km")).alias("medalists"),
        half_up_mean_2(F.col("_s"), F.col("_k")).alias("everyone"),
    ).orderBy(F.asc_nulls_last("sex"))


def weight_series(m: Model, edition: Edition = Edition(), sex: str = "M") -> DataFrame:
    """Known weights of athletes of one sex, one row per entry of the edition (weight)."""
    athletes = _athletes(m).where((F.col("sex") == sex) & F.col("weight").isNotNull()).select("athlete_id", "weight")
    return edition_entries(m, edition).join(athletes, "athlete_id").select("weight")


# Largest run of equal weights generated from one histogram row.
RUN_LENGTH = 10_000


def sorted_weights(m: Model, edition: Edition = Edition(), sex: str = "M") -> DataFrame:
    """The weight series, ascending (weight), one row per entry.

    The sort runs on the weight histogram, cut into runs of at most
    ``RUN_LENGTH`` equal weights, and the rows are generated after the sort,
    inside each sorted partition. Only runs cross the shuffle, and a weight
    shared by a large share of the entries is spread over many runs, and so
    over many tasks, instead of landing in one range partition.
    """
    counted = weighted_series(m, edition, sex).groupBy("weight").agg(F.sum("_n").alias("_n"))
    runs = counted.select(
        "weight",
        "_n",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("_n") / RUN_LENGTH).cast("long") - 1)).alias("_run"),
    )
    sized = runs.select("weight", "_run", F.least(F.lit(RUN_LENGTH), F.col("_n") - F.col("_run") * RUN_LENGTH).alias("_k"))
    ordered = sized.orderBy("weight", "_run")
    return ordered.select("weight", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i")).select("weight")


def weighted_series(m: Model, edition: Edition = Edition(), sex: str = "M") -> DataFrame:
    """The weight series as (weight, _n): each athlete's weight with the number
    of their entries at the edition, counted before the athlete join."""
    athletes = _athletes(m).where((F.col("sex") == sex) & F.col("weight").isNotNull()).select("athlete_id", "weight")
    counted = edition_entries(m, edition).groupBy("athlete_id").agg(F.count(F.lit(1)).alias("_n"))
    return counted.join(athletes, "athlete_id").select("weight", "_n")


def weight_count(m: Model, edition: Edition = Edition(), sex: str = "M") -> DataFrame:
    """Length of the weight series (n)."""
    series = weighted_series(m, edition, sex)
    return series.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n"))


def weight_histogram(series: DataFrame) -> DataFrame:
    """From a weighted series (weight, _n): distinct weights with the 1-based rank range each one covers in the
    ascending series, and the series length (weight, first_rank, last_rank, n).

    The histogram is aggregated before the ordering window, and its size is
    bounded by the number of distinct ``decimal(5,2)`` values, so the single
    window partition stays small whatever the length of the series.
    """
    counted = series.groupBy("weight").agg(F.sum("_n").alias("_n"))
    ordered = Window.orderBy("weight")
    running = F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = counted.select("weight", "_n", running.alias("last_rank"), total.alias("n"))
    return ranked.select("weight", (F.col("last_rank") - F.col("_n") + 1).alias("first_rank"), "last_rank", "n")


def histogram_median(histogram: DataFrame) -> Column:
    """Exact median from a rank histogram: the middle value, or the exact mean
    of the two middle values. NULL for an empty series."""
    low = F.call_function("div", F.col("n") + 1, F.lit(2))
    high = F.call_function("div", F.col("n"), F.lit(2)) + 1

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("first_rank") <= rank) & (F.col("last_rank") >= rank), F.col("weight")))

    return ((at(low) + at(high)) / F.lit(2)).cast("double")


def values_at_ranks(histogram: DataFrame, first: int, last: int) -> DataFrame:
    """Series values at 1-based ranks ``first`` to ``last``, one row per rank."""
    lo = F.greatest(F.col("first_rank"), F.lit(first))
    hi = F.least(F.col("last_rank"), F.lit(last))
    hit = histogram.where((F.col("last_rank") >= first) & (F.col("first_rank") <= last))
    return hit.select("weight", F.explode(F.sequence(lo, hi)).alias("rank")).orderBy("rank").select("weight")


def weight_slice(
    m: Model, offset: int, limit: int = 2, edition: Edition = Edition(), sex: str = "M"
) -> DataFrame:
    """Weights at ranks ``offset + 1`` to ``offset + limit`` of the ascending
    series (weight); fewer or none when the series is shorter."""
    if limit <= 0:
        return weight_series(m, edition, sex).limit(0)
    return values_at_ranks(weight_histogram(weighted_series(m, edition, sex)), offset + 1, offset + limit)


def median_weight(m: Model, edition: Edition = Edition(), sex: str = "M") -> DataFrame:
    """Exact median of the weight series, the mean of the two middle values for
    an even count (median), computed in decimal arithmetic from the weight
    histogram."""
    histogram = weight_histogram(weighted_series(m, edition, sex))
    return histogram.agg(histogram_median(histogram).alias("median"))


def top_countries_by_medals(
    m: Model, years: tuple[int, int] = MEDAL_YEARS, k: int = TOP_MEDAL_COUNTRIES
) -> DataFrame:
    """Medal table over an inclusive range of years, both seasons, top k
    countries (country, n_medals)."""
    medals = m.participation.where(F.col("year").between(*years) & F.col("medal").isNotNull())
    counted = with_country(m, medals).groupBy("country").agg(F.count(F.lit(1)).alias("n_medals"))
    return top_k(counted, k, [F.desc("n_medals"), F.asc_nulls_last("country")])


# Equivalent SQL (DuckDB) for the queries above, edition 1984 Summer, sex M.
def _half_up_2(s: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN (sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n}))) / 100.0::DOUBLE END"


_EDITION_SQL = MODEL_CTES_SQL + """,
ed AS (SELECT * FROM participation WHERE year = 1984 AND season = 'Summer'),
ed_country AS (SELECT * FROM entry_country WHERE year = 1984 AND season = 'Summer'),
series AS (
    SELECT a.weight FROM ed p JOIN athlete a ON a.athlete_id = p.athlete_id
    WHERE a.sex = 'M' AND a.weight IS NOT NULL
)
"""
TOP_ATHLETES_SQL = MODEL_CTES_SQL + """,
counted AS (
    SELECT athlete_id, sport, count(*) AS n_entries FROM participation GROUP BY athlete_id, sport
    ORDER BY n_entries DESC, athlete_id ASC NULLS LAST, sport ASC NULLS LAST LIMIT 20
)
SELECT a.athlete_id, a.name, a.sex, a.age, a.height, a.weight, c.sport, c.n_entries
FROM counted c JOIN athlete a ON a.athlete_id = c.athlete_id
ORDER BY c.n_entries DESC, c.athlete_id ASC, c.sport ASC NULLS LAST
"""
TOP_ATHLETES_SEX_SHARE_SQL = MODEL_CTES_SQL + """,
best AS (
    SELECT athlete_id, count(*) AS n FROM participation GROUP BY athlete_id
    ORDER BY n DESC, athlete_id ASC NULLS LAST LIMIT 20
)
SELECT a.sex, count(*)::DOUBLE / 20.0 * 100.0 AS pct
FROM best b LEFT JOIN athlete a ON a.athlete_id = b.athlete_id GROUP BY a.sex
"""
TOP_ATHLETES_MEAN_HEIGHT_SQL = MODEL_CTES_SQL + """,
best AS (
    SELECT p.athlete_id, count(*) AS n FROM participation p JOIN athlete a ON a.athlete_id = p.athlete_id
    WHERE a.height IS NOT NULL GROUP BY p.athlete_id
    ORDER BY n DESC, p.athlete_id ASC LIMIT 20
)
SELECT avg(a.height)::DOUBLE AS mean_height FROM best b JOIN athlete a ON a.athlete_id = b.athlete_id
"""
AGE_SUMMARY_BY_COUNTRY_SQL = _EDITION_SQL + f"""
SELECT country, {_half_up_2("sum(a.age * 100)::BIGINT", "count(a.age)")} AS mean_age,
    count(*) AS n_entries, min(a.age) AS min_age, max(a.age) AS max_age
FROM ed_country e JOIN athlete a ON a.athlete_id = e.athlete_id
GROUP BY country ORDER BY country ASC NULLS LAST
"""
TOP_COUNTRIES_BY_ENTRIES_SQL = _EDITION_SQL + """
SELECT country, count(*) AS n_entries FROM ed_country GROUP BY country
ORDER BY n_entries DESC, country ASC NULLS LAST LIMIT 10
"""
MODAL_COUNTRY_SQL = _EDITION_SQL + """
SELECT (SELECT country FROM ed_country WHERE country IS NOT NULL GROUP BY country
        ORDER BY count(*) DESC, country ASC LIMIT 1) AS country
"""
MEAN_AGE_COMPARISON_SQL = _EDITION_SQL + f"""
SELECT {_half_up_2("sum(a.age * 100) FILTER (WHERE p.medal IS NOT NULL)::BIGINT",
                   "count(a.age) FILTER (WHERE p.medal IS NOT NULL)")} AS medalists,
       {_half_up_2("sum(a.age * 100)::BIGINT", "count(a.age)")} AS everyone
FROM ed p JOIN athlete a ON a.athlete_id = p.athlete_id
"""
MEAN_WEIGHT_COMPARISON_SQL = _EDITION_SQL + f"""
SELECT a.sex,
    {_half_up_2("sum(a.weight * 100) FILTER (WHERE p.medal IS NOT NULL)::BIGINT",
                "count(a.weight) FILTER (WHERE p.medal IS NOT NULL)")} AS medalists,
    {_half_up_2("sum(a.weight * 100)::BIGINT", "count(a.weight)")} AS everyone
FROM ed p JOIN athlete a ON a.athlete_id = p.athlete_id
GROUP BY a.sex ORDER BY a.sex ASC NULLS LAST
"""
SORTED_WEIGHTS_SQL = _EDITION_SQL + "SELECT weight FROM series ORDER BY weight"
WEIGHT_COUNT_SQL = _EDITION_SQL + "SELECT count(*) AS n FROM series"
WEIGHT_SLICE_SQL = _EDITION_SQL + "SELECT weight FROM series ORDER BY weight LIMIT 2 OFFSET 100"
MEDIAN_WEIGHT_SQL = _EDITION_SQL + """,
ranked AS (SELECT weight, row_number() OVER (ORDER BY weight) AS r, count(*) OVER () AS n FROM series)
SELECT (SELECT ((max(weight) FILTER (WHERE r = (n + 1) // 2) + max(weight) FILTER (WHERE r = n // 2 + 1)) / 2)::DOUBLE
        FROM ranked) AS median
"""
TOP_COUNTRIES_BY_MEDALS_SQL = MODEL_CTES_SQL + """
SELECT country, count(*) AS n_medals FROM entry_country
WHERE year BETWEEN 1992 AND 2016 AND medal IS NOT NULL
GROUP BY country ORDER BY n_medals DESC, country ASC NULLS LAST LIMIT 15
"""
