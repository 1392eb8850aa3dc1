"""Small helpers: path naming, size settings, split bounds, half-up rounding."""

from __future__ import annotations

import os
from podium.session import canonical_path, input_tag
from podium.sources.csv_files import byte_size, split_bound


def test_paths_and_tags():
    assert canonical_path("s3a://bucket/games") == "s3a://bucket/games"
    assert os.path.isabs(canonical_path("games"))
    assert input_tag("a/b") == input_tag(os.path.abspath("a/b"))
    assert input_tag("a/b") != input_tag("a/c")


def test_size_settings():
    assert byte_size("4194304b") == 4 << 20
    assert byte_size("8MB") == 8 << 20
    assert byte_size("64m") == 64 << 20
    assert byte_size("100") == 100


def test_split_bound_counts_open_cost_chunks(spark, scratch):
    folder = os.path.join(scratch, "f")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("x\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("y" * (9 << 20))
    assert split_bound(spark, folder) == 1 + 3
