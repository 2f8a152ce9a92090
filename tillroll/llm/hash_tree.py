"""A hash tree over the rows of a dataset: one value that any change of any row changes.

The rows of each group hang below a subroot in order, ``FANOUT`` to a node, and the
subroots hang below the root in the same way.  To check a row, its hash is folded
up to the root: put in its place among its siblings, it gives the parent's hash,
and so on.  Each parent keeps copies of the state of its hash before every
child, so folding starts from the right copy and reads only the replaced value
and the siblings to the right of it.

Rows are worked on in runs of ``FANOUT**LEVELS`` neighbours, each a whole subtree.  The roots
of the runs are far fewer, and are treated as rows in turn until one is left.
What lies above a run is then passed down to it once for all its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_row_number
from tillroll.session import stored

FANOUT = 8
LEVELS = 5               # of the tree that one task works on at a time
DIGITS = 64              # of a hash
STEP = "struct<before: string, after: string>"  # the siblings of a node on either side


def row_hash(*values: Column) -> Column:
    """The hash of a row: each value's length in bytes, a colon and the value, or ``-`` for a null one."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def check_rows(rows: DataFrame, order: str, group: str, levels: int = LEVELS) -> DataFrame:
    """Build the tree over the hashes ``leaf`` of ``rows`` and fold each row's present hash ``found`` up to the root.

    Rows go by ``order`` within each ``group`` (null first in both), equal ones by ``leaf``; groups go
    by their name as bytes.  Adds ``subroot`` and ``root`` of the tree, ``proof_sha256`` (the hash of all
    siblings on the way up), ``folded_root`` (what the present hash gives) and ``verified``,
    whether that is the root.  A null ``found`` gives a null ``folded_root``, which is not verified.
    Other columns stay; those with the added names are replaced.  ``levels`` is the height of the
    subtrees that tasks work on.
    """
    added = ["subroot", "root", "proof_sha256", "folded_root", "verified"]
    columns = [c for c in rows.columns if c not in added]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # never null, and in the same order
    keyed = rows.select(F.struct(*columns).alias("row"), name.alias("g"), F.col(order).alias("o"), F.col("leaf").alias("hash"), "found")
    leaves = stored(_placed(keyed, [F.col("o").asc_nulls_first(), F.col("hash")], ["g"]).drop("o"), "leaves")

    schema = leaves.select("row").schema
    for column in added[:-1]:
        schema = schema.add(column, "string")
    tree = _Subtrees(levels)
    folded = tree.with_paths(leaves, tree.paths(leaves)).mapInArrow(tree.fold, schema)
    return folded.select("row.*", *added[:-1], F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def _placed(nodes: DataFrame, order: list[Column], group: list[str]) -> DataFrame:
    """``n``, the place of each node in its group from 0 on, and ``size``, the nodes of the group."""
    placed = global_row_number(nodes, order, "n", group, count_name="size", kind="bigint")
    return placed.withColumn("n", F.col("n") - 1)


def _level(nodes: list[bytes]) -> tuple[list[bytes], list[tuple]]:
    """The parents of ``nodes``; for each node, its parent's state before it, and the siblings before and after it."""
    parents, slots = [], []
    for first in range(0, len(nodes), FANOUT):
        children = nodes[first:first + FANOUT]
        whole, state = b"".join(children), hashlib.sha256()
        for k, child in enumerate(children):
            slots.append((state.copy(), whole[:DIGITS * k], whole[DIGITS * (k + 1):]))
            state.update(child)
        parents.append(state.hexdigest().encode())
    return parents, slots


def _hashes(column: pa.ChunkedArray) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def _folded(value: bytes | None, proof, state, before: bytes, after: bytes) -> bytes | None:
    """The parent's hash with ``value`` in the place that ``state`` stops at; ``proof`` takes in the siblings."""
    proof.update(before + after)
    if value is None:
        return None
    state = state.copy()
    state.update(value + after)
    return state.hexdigest().encode()


class _Subtrees:
    """The tree in subtrees of a given height, which tasks work on whole."""

    def __init__(self, levels: int) -> None:
        self.height, self.span = levels, FANOUT**levels

    def paths(self, nodes: DataFrame, across_groups: bool = False) -> DataFrame:
        """For each run ``n`` of the ``nodes`` of a group ``g``: the group's subroot, and the siblings from the run's root up.

        ``nodes`` has ``g``, ``n``, ``size`` and ``hash``.
        """
        roots = stored(self.in_runs(nodes.select("g", "n", "size", "hash")).mapInArrow(
            self.run_roots, "g string, n bigint, size bigint, hash string"), "run_roots")
        if not roots.where("size > 1").isEmpty():
            return self.extended(roots, self.paths(roots, across_groups)).select("g", "n", "subroot", "path")
        if across_groups:
            return roots.select("g", "n", F.col("hash").alias("subroot"), F.array().cast(f"array<{STEP}>").alias("path"))
        groups = stored(_placed(roots.select(F.col("g").alias("name"), "hash"), [F.col("name")], []).withColumn("g", F.lit("")), "subroots")
        return self.extended(groups, self.paths(groups, across_groups=True)).select(
            F.col("name").alias("g"), F.lit(0).cast("bigint").alias("n"), F.col("hash").alias("subroot"), "path")

    def extended(self, nodes: DataFrame, paths: DataFrame) -> DataFrame:
        """``nodes`` with their siblings up to the root, and the subroot of their group."""
        if "name" not in nodes.columns:
            nodes = nodes.withColumn("name", F.lit(""))
        return stored(self.with_paths(nodes.select("g", "n", "size", "hash", "name"), paths).mapInArrow(
            self.extend, f"g string, n bigint, hash string, name string, subroot string, path array<{STEP}>"), "paths")

    def with_paths(self, nodes: DataFrame, paths: DataFrame) -> DataFrame:
        """Whole runs of nodes, each after a row with ``n`` -1 that holds what lies above the run."""
        above = paths.select("g", F.col("n").alias("run"), F.lit(-1).cast("bigint").alias("n"), "subroot", "path")
        below = nodes.withColumn("run", F.expr(f"n div {self.span}"))
        both = below.unionByName(above, allowMissingColumns=True)
        return both.repartition("g", "run").sortWithinPartitions("g", "run", "n")

    def in_runs(self, nodes: DataFrame) -> DataFrame:
        run = F.expr(f"n div {self.span}")
        return nodes.repartition("g", run).sortWithinPartitions("g", "n")

    def runs(self, batches: Iterator[pa.RecordBatch], first: int) -> Iterator[pa.Table]:
        """Join batches and cut them into runs; a run begins where ``n`` is ``first``, as a multiple of the span if that is 0."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            n = rest["n"].to_numpy()
            begins = np.flatnonzero(n == first if first else n % self.span == 0)
            for a, b in zip(begins[:-1], begins[1:]):
                yield rest.slice(a, b - a)
            rest = rest.slice(begins[-1]) if len(begins) else rest
        if rest is not None and len(rest):
            yield rest

    def levels_above(self, nodes: list[bytes], size: int) -> Iterator[tuple[list[bytes], list[tuple]]]:
        """The levels above a run's nodes; a group that fits into one run ends where one node is left."""
        height = 0
        while height < self.height if size > self.span else len(nodes) > 1:
            nodes, slots = _level(nodes)
            yield nodes, slots
            height += 1

    def run_roots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The root of each run, as a node of the next tree."""
        for run in self.runs(batches, 0):
            nodes, size = _hashes(run["hash"]), run["size"][0].as_py()
            for nodes, _ in self.levels_above(nodes, size):
                pass
            yield pa.record_batch({"g": run["g"].slice(0, 1).combine_chunks(), "n": pa.array([run["n"][0].as_py() // self.span]),
                                   "size": pa.array([-(-size // self.span)]), "hash": pa.array([nodes[0].decode()])})

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The siblings of each node of a run up to the root."""
        for run in self.runs(batches, -1):
            above, nodes = run.slice(0, 1), run.slice(1)
            at, paths = np.arange(len(nodes)), [[] for _ in range(len(nodes))]
            for _, slots in self.levels_above(_hashes(nodes["hash"]), nodes["size"][0].as_py()):
                for path, i in zip(paths, at):
                    path.append({"before": slots[i][1].decode(), "after": slots[i][2].decode()})
                at = at // FANOUT
            up = above["path"][0].as_py()
            step = pa.struct([("before", pa.string()), ("after", pa.string())])
            yield pa.record_batch([*(nodes[c].combine_chunks() for c in ("g", "n", "hash", "name")),
                                   pa.array([above["subroot"][0].as_py()] * len(nodes)),
                                   pa.array([path + up for path in paths], pa.list_(step))],
                                  ["g", "n", "hash", "name", "subroot", "path"])

    def fold(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fold the present hash of every row up to the root."""
        for run in self.runs(batches, -1):
            above, rows = run.slice(0, 1), run.slice(1)
            nodes, values, at = _hashes(rows["hash"]), _hashes(rows["found"]), range(len(rows))
            proofs = [hashlib.sha256() for _ in values]
            for nodes, slots in self.levels_above(nodes, rows["size"][0].as_py()):
                values = [_folded(v, proof, *slots[i]) for v, proof, i in zip(values, proofs, at)]
                at = [i // FANOUT for i in at]
            root = nodes[0]
            for step in above["path"][0].as_py():
                before, after = step["before"].encode(), step["after"].encode()
                state = hashlib.sha256(before)
                values = [_folded(v, proof, state, before, after) for v, proof in zip(values, proofs)]
                root = hashlib.sha256(before + root + after).hexdigest().encode()
            count = len(rows)
            yield pa.record_batch([rows["row"].combine_chunks(), pa.array([above["subroot"][0].as_py()] * count), pa.array([root.decode()] * count),
                                   pa.array([p.hexdigest() for p in proofs]), pa.array([v and v.decode() for v in values], pa.string())],
                                  ["row", "subroot", "root", "proof_sha256", "folded_root"])
