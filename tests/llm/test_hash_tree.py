"""The hash tree against a plain version that builds every level, on rows made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import hash_tree


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes, at):
    """Siblings on both sides of node ``at`` level by level, and the last node."""
    path = []
    while len(nodes) > 1:
        first = at - at % 8
        path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 8])))
        nodes, at = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return path, nodes[0]


def expected(rows):
    """Rows are (id, group, leaf, found)."""
    def order(x):
        return x is not None, x.encode() if isinstance(x, str) else x
    groups = sorted({r[1] for r in rows}, key=order)
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (order(r[0]), r[2])) for g in groups}
    subroots = [climb([r[2] for r in members[g]], 0)[1] for g in groups]
    out = []
    for k, g in enumerate(groups):
        for i, (row_id, _, leaf, found) in enumerate(members[g]):
            low, high = climb([r[2] for r in members[g]], i)[0], climb(subroots, k)
            value = found
            for before, after in low + high[0]:
                value = value and h(before, value, after)
            out.append((row_id, g, leaf, subroots[k], high[1], h(*[x for pair in low + high[0] for x in pair]), value, value == high[1]))
    return out


COLUMNS = ["doc_id", "lang", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


@pytest.mark.parametrize("levels", [1, 5])
def test_matches_a_plain_tree(spark, monkeypatch, levels):
    rng = random.Random(levels)
    sizes = {None: 9, "": 1, "é": 65, "en": 600, "zz": 8, "a": 64, **{f"g{i}": 1 for i in range(70)}}
    rows = []
    for g, size in sizes.items():
        for _ in range(size):
            leaf = h(str(rng.random()))
            rows.append((rng.choice([None, *range(400)]), g, leaf, leaf if rng.random() < 0.7 else rng.choice([None, h("other")])))
    rows.append(rows[40])
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, lang string, leaf string, found string, root string").repartition(5)
    found = hash_tree.check_rows(table, "doc_id", "lang", levels=levels).select(*COLUMNS).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_lone_and_no_rows(spark):
    one = spark.createDataFrame([(1, "en", h("a"), h("a"))], "doc_id bigint, lang string, leaf string, found string")
    row = hash_tree.check_rows(one, "doc_id", "lang").first()
    assert row["root"] == row["subroot"] == row["folded_root"] == h("a") and row["proof_sha256"] == h("") and row["verified"]
    assert hash_tree.check_rows(one.limit(0), "doc_id", "lang").count() == 0


def test_row_hash_tells_nulls_and_borders_apart(spark):
    table = spark.createDataFrame([(1, None, "é:"), (1, "-", "x"), (1, "", None)], "a int, b string, c string")
    found = [r[0] for r in table.select(hash_tree.row_hash(*map(F.col, "abc"))).collect()]
    assert found == [h("1:1", "-", "3:é:"), h("1:1", "1:-", "1:x"), h("1:1", "0:", "-")]
