"""Column expressions that split a contest label into its parts.

A delivered contest label reads ``<sport> <gender token> <discipline>``. The
rules here are pure column expressions, so they run inside whole-stage code
generation and can be applied to any DataFrame that has the two columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender tokens as written in labels, and the gender each one stands for.
MEN_TOKEN = "Men's"
WOMEN_TOKEN = "Women's"
MIXED_TOKEN = "Mixed"

# Longest discipline kept, in characters.
DISCIPLINE_WIDTH = 150


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_rest(sport: str | Column = "sport", event: str | Column = "event") -> Column:
    """The label without its first ``length(sport)`` characters.

    Nothing checks that the removed prefix actually spells the sport.
    """
    s, e = _col(sport), _col(event)
    return F.substring(e, F.length(s) + 1, F.length(e) + 1)


def gender_token(text: str | Column) -> Column:
    """Gender token of a text: ``Men's`` if it starts with ``Men``, ``Women's``
    if it starts with ``Wom``, else ``Mixed`` (NULL included). Case-sensitive."""
    t = _col(text)
    return (
        F.when(t.startswith("Men"), F.lit(MEN_TOKEN))
        .when(t.startswith("Wom"), F.lit(WOMEN_TOKEN))
        .otherwise(F.lit(MIXED_TOKEN))
    )


def label_token(sport: str | Column = "sport", event: str | Column = "event") -> Column:
    """Gender token of a label, read from the text that follows the sport."""
    return gender_token(F.trim(label_rest(sport, event)))


def discipline_of(rest: Column, token: Column) -> Column:
    """Every occurrence of the token removed, cut to the declared width, trimmed."""
    removed = F.replace(rest, token, F.lit(""))
    return F.trim(F.substring(removed, 1, DISCIPLINE_WIDTH))


def gender_of(token: Column) -> Column:
    """Token without its trailing ``'s``; ``Mixed`` unchanged."""
    return F.when(token == MIXED_TOKEN, token).otherwise(F.substring(token, F.lit(1), F.length(token) - 2))


def rebuilt_label(sport: str | Column, gender: str | Column, discipline: str | Column) -> Column:
    """The label a contest stands for: sport, gender token and discipline joined by
    single blanks, the sport standing in for an empty discipline. NULL parts give NULL."""
    s, g, d = _col(sport), _col(gender), _col(discipline)
    token = (
        F.when(g == "Men", F.lit(MEN_TOKEN))
        .when(g == "Women", F.lit(WOMEN_TOKEN))
        .otherwise(F.lit(MIXED_TOKEN))
    )
    return F.concat(s, F.lit(" "), token, F.lit(" "), F.when(d == "", s).otherwise(d))
