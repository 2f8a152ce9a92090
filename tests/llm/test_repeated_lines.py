"""Repeated lines against a brute-force version, on texts made up for the test."""

import collections
import random

import pytest

from tillroll.llm import repeated_lines

SPACE = " \t\n\v\f\r"


def expected(rows):
    """Lines and dropped lines of each row, by comparing all lines."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    place = {i: r[0] if r[0] is not None else 2**63 for i, r in enumerate(rows)}
    holders = collections.defaultdict(set)
    for i, (_, text, *_) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add(place[i])
    out = []
    for i, (doc_id, text, *_) in enumerate(rows):
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == place[i]]
        out.append((doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    common = ["All rights reserved", "  ALL rights RESERVED\r", "short", "ÉCOLE des arts", "école des arts", "日本語の文章です。ね", "exactly10!", "nine char"]
    rows = []
    for i in range(120):
        lines = [rng.choice(common) if rng.random() < 0.4 else f"line {rng.randrange(4000)} of its own" for _ in range(rng.randrange(12))]
        rows.append((i * 3, "\n".join(lines), "x", "y"))
    rows += [(500, None, None, None), (501, "", "x", None), (502, "\n\n", "x", None), (None, common[0], "x", None), (None, "only here, twice", "x", None),
             (None, "only here, twice", "x", None), (503, "twice in one text\ntwice in one text", "x", None), (504, ("long " * 600_000) + "\n" + common[0], "x", None)]
    return rows + [rows[5]]


def test_matches_brute_force(spark, rows):
    table = spark.createDataFrame(rows, "doc_id bigint, text string, kept string, digest string")
    found = repeated_lines.remove_repeated_lines(table.repartition(7)).select("doc_id", "kept", "n_lines", "n_dropped", "digest").collect()
    assert sorted(map(str, (tuple(r)[:4] for r in found))) == sorted(map(str, expected(rows)))
    assert repeated_lines.remove_repeated_lines(table.limit(0)).count() == 0


def test_full_filters_change_nothing(spark, rows):
    """Filters far too small for the lines suspect nearly all of them."""
    table = spark.createDataFrame(rows, "doc_id bigint, text string, kept string, digest string")
    found = repeated_lines.remove_repeated_lines(table, filter_words=8).select("doc_id", "kept", "n_lines", "n_dropped").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_lines_in_two_tasks_are_found():
    a, b = repeated_lines.SeenTwice(1 << 14), repeated_lines.SeenTwice(1 << 14)
    lines = [d for i in range(3000) for d in repeated_lines.line_digests(f"some line {i}", 10)]
    a.add(lines[:2000])
    b.add(lines[1000:] + lines[2500:2600])
    a.merge(b)
    known = a.knows(lines)
    assert known[1000:2000].all() and known[2500:2600].all() and known.sum() < 1110
