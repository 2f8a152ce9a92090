"""Distributed row numbers and tiles equal a brute-force numbering."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_row_number, global_tiles, tile_of


def brute_tiles(n, tiles):
    # ntile: sizes differ by at most one, earlier tiles larger.
    q, r = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + (1 if t < r else 0))
    return out


@pytest.mark.parametrize("n", [0, 1, 4, 5, 6, 59, 503])
def test_tiles_match_brute_force(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.randint(0, 3)) for i in range(n)]  # heavy ties in v
    df = spark.createDataFrame(rows, "id int, v int").repartition(7)
    got = global_tiles(df, [F.col("v").desc(), F.col("id").asc()], 5, "tile").toPandas()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    want = dict(zip([r[0] for r in expected], brute_tiles(n, 5)))
    assert {int(a): int(b) for a, b in zip(got["id"], got["tile"])} == want


def test_row_number_within_groups(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("abc"), rng.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(5)
    got = global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "rn", partition_by=["g"], count_name="n").toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).sort_values(["g", "v", "id"])
    pdf["rn"] = pdf.groupby("g").cumcount() + 1
    merged = got.merge(pdf, on="id", suffixes=("", "_want"))
    assert (merged["rn"] == merged["rn_want"]).all()
    assert (merged["n"] == merged["g"].map(pdf.groupby("g").size())).all()


def test_tile_formula_matches_brute_force(spark):
    rows = [(n, i) for n in range(1, 40) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n int, i int").select("n", "i", tile_of(F.col("i"), F.col("n"), 5).alias("t"))
    got = {(r["n"], r["i"]): r["t"] for r in df.collect()}
    for n in range(1, 40):
        assert [got[(n, i)] for i in range(1, n + 1)] == brute_tiles(n, 5)


def test_ranks_take_no_checkpoint(spark, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("too large")
    rows = spark.createDataFrame([(3,), (1,)], "x int")
    monkeypatch.setattr(type(rows), "checkpoint", refuse)
    assert {tuple(r) for r in global_row_number(rows, [F.col("x")]).collect()} == {(1, 1), (3, 2)}
