"""Rule-based document filter: one table of thresholds, one Spark projection.

Every measure is a column expression, so the whole filter runs inside the
scan's stage, without a shuffle and without Python.

Defined results: a null or blank text has no words and fails the length rule;
repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import BLANKS

SYMBOLS = "#*$%&|<>"
# Bytes per character from which a text isn't in Latin script.
OTHER_SCRIPT_BYTES = 1.5
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for with on as it "
    "le la les de des et en un une que du pour est dans "
    "der die das und den von zu mit ist nicht ein eine "
    "el los las y por con del se una"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; None leaves a side open. A measure that says nothing of a text is null and passes."""

    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value = F.col(self.measure)
        sides = [value >= self.low] * (self.low is not None) + [value <= self.high] * (self.high is not None)
        return F.coalesce(reduce(Column.__and__, sides, F.lit(True)), F.lit(True))


BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_ratio", high=0.5))
RULES = (
    Rule("mean_word_length", low=2, high=15),
    Rule("symbol_ratio", high=0.25),
    Rule("n_stop_words", low=2),
    Rule("dup_line_ratio", high=0.5),
)


def removed(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def windows(hashes: Column, width: int) -> Column:
    """One hash for each run of ``width`` neighbours, by hashing neighbouring hashes together."""
    for _ in range(width - 1):
        n = F.size(hashes)
        left, right = F.slice(hashes, F.lit(1), F.greatest(n - 1, F.lit(0))), F.slice(hashes, F.lit(2), n)
        hashes = F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))
    return hashes


def stop_words() -> Column:
    """How many different stop words a text has, in any case; null in scripts other than the list's.

    Latin letters take one byte and now and then two, those of other scripts two or more.
    """
    listed = F.array(*[F.xxhash64(F.lit(w)) for w in STOP_WORDS])
    as_written = F.size(F.array_intersect("_words", listed))
    low = F.transform(F.split(F.lower("_spaced"), " "), lambda word: F.xxhash64(word))
    other_script = F.octet_length("_text") > OTHER_SCRIPT_BYTES * F.length("_text")
    return F.when(other_script, F.lit(None)).when(as_written >= 2, as_written).otherwise(F.size(F.array_intersect(low, listed)))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures that rules may name.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text. Words and windows are compared by 64-bit
    hashes within one document; sorting the windows with their places keeps
    long texts linearithmic.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), BLANKS[1:], text)
    steps = docs.withColumn("_text", text).withColumn("_spaced", spaced)
    steps = steps.withColumn(
        "_words", F.transform(F.array_remove(F.split("_spaced", " "), ""), lambda word: F.xxhash64(word))
    ).withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
    steps = steps.withColumn("_windows", windows(F.col("_words"), 3))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    steps = steps.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    steps = steps.withColumn(
        "_repeats",
        F.sort_array(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda x, k: F.coalesce(x["h"] == F.get("_sorted", k - 1)["h"], F.lit(False))
                    | F.coalesce(x["h"] == F.get("_sorted", k + 1)["h"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    # Each window adds the words that the window before it does not cover.
    covered = F.aggregate(
        F.transform("_repeats", lambda at, k: F.least(F.lit(3), F.coalesce(at - F.get("_repeats", k - 1), F.lit(3)))),
        F.lit(0),
        lambda total, new: total + new,
    )
    n_words = F.greatest(F.col("n_words"), F.lit(1))
    return (
        steps.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(removed(F.col("_spaced"), " ")).cast("long"))
        .withColumn("n_symbols", (F.length("_text") - F.length(removed(F.col("_text"), SYMBOLS))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .withColumn("n_stop_words", stop_words())
        .withColumn("mean_word_length", F.col("word_chars") / n_words)
        .withColumn("symbol_ratio", F.col("n_symbols") / n_words)
        .withColumn("dup_line_ratio", F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)))
        .withColumn("repeat_word_ratio", F.col("n_repeat_words") / n_words)
        .drop("_text", "_spaced", "_words", "_lines", "_windows", "_sorted", "_repeats")
    )


def verdict(rules: tuple[Rule, ...]) -> Column:
    """True when every rule passes."""
    return reduce(Column.__and__, (rule.passes() for rule in rules), F.lit(True))


def judge(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed`` and ``kept``."""
    return (
        measured(docs.select("doc_id", "text")).drop("text")
        .withColumn("base_failed", ~verdict(base))
        .withColumn("kept", verdict(base) & verdict(rules))
    )


def keep_good(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = measured(docs.select("text", row)).select("_row", (verdict(base) & verdict(rules)).alias("_kept"))
    # Row numbers keep the optimizer from writing out every measure again inside the filter.
    return judged.withColumn("_at", F.monotonically_increasing_id()).filter("_kept and _at >= 0").select("_row.*")
