"""Row selection: the first row per key, sorted in one go or in slices."""

from __future__ import annotations

from podium.operators.rows import first_row_per_key, sort_slices
from podium.plans.model import ATHLETE_ORDER

from tests.frames import entries


def test_slices_give_the_same_first_rows(spark):
    rows = [{"id": i % 7 or None, "year": 2000 + i % 3 if i % 5 else None, "name": f"Name {i}", "age": i % 4 or None} for i in range(60)]
    df = entries(spark, *rows)
    whole = first_row_per_key(df, ["id"], ATHLETE_ORDER, ATHLETE_ORDER)
    sliced = first_row_per_key(df, ["id"], ATHLETE_ORDER, ATHLETE_ORDER, slices=3)
    assert sliced.columns == whole.columns
    assert sorted(map(str, sliced.collect())) == sorted(map(str, whole.collect()))
    assert sliced.count() == 7


def test_a_task_with_many_rows_sorts_them_in_slices(spark):
    df = spark.range(0, 100, 1, 4)
    assert sort_slices(df, 100, limit=25) == 1
    assert sort_slices(df, 100, limit=10) == 3
    assert sort_slices(df, 0) == 1
