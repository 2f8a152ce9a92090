"""Near-duplicate documents by a chosen-path join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least the threshold.  The join samples shared
shingles: a set follows, from the root, the path of one of its shingles, picked
by a random order that all sets share, so similar sets mostly take the same
path.  Sets that meet in a small bucket are compared with each other; a large
bucket is split again on further sampled shingles.  Independent runs repeat
this until few linked pairs are missed.

The buckets compare small sketches and only propose groups of related sets.
Each group is then compared once with its whole shingle sets, in square blocks
of bounded size, so that links and their counts are exact and no table of
pairs is ever made.  Equal sets count as one until the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.components import connected_components, lowest_linked
from tillroll.llm.storage import by_group, frugal
from tillroll.session import stored

SKETCH = 64          # smallest shingle hashes kept of a set
ALIKE = 0.4          # similarity of sketches from which sets are compared whole
SMALL_BUCKET = 1000  # most sets of a bucket that are compared with each other
SPLITS = 2           # further shingles on which a set of a large bucket is split
DEPTH = 3            # splits, after which the rest of a bucket counts as one group
BLOCK = 1000         # sets on either side of a whole comparison, on average


def near_duplicates(documents: DataFrame, threshold: float = 0.8, recall: float = 0.99999) -> DataFrame:
    """The class of near duplicates of every row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``class_id`` (smallest ``doc_id`` among all documents
    that links connect with this one) and ``n_links`` (other rows whose
    similarity is at least ``threshold``), one row per input row.  ``recall`` is
    what the join aims at for pairs whose sketches are as alike as their sets.  At the
    threshold, a pair of which one text contains the other is overlooked more often:
    about 1 in 5,000 times, and up to 2 in 100 times where very many similar texts
    make its bucket split three times.  That takes effect only if no other link joins the two.

    Words are compared in lower case.  A text of one to four words counts as a
    single shingle.  A text that is null, empty or has no word is in a class of
    its own.  Repeated rows are linked like any other copies.  Other columns are
    ignored.
    """
    whole = documents.select("doc_id", "text").mapInArrow(
        frugal(_features), "doc_id bigint, node bigint, size bigint, sketch binary, shingles binary")
    features = stored(whole.drop("shingles"), "sketches")  # making whole sets again costs less than storing them
    sets = stored(features.where("size > 0").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch")), "sets")
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold * (1 - (1 - threshold) ** SPLITS)))
    related = connected_components(_proposed(sets, runs))

    groups = stored(related, "related")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = stored(groups.join(blocks, "component").join(sets.select("node", "copies", "first_id"), "node"), "wanted")
    whole = (whole.where("size > 0").select("doc_id", "node", "shingles")
             .join(wanted.hint("merge"), "node").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .dropDuplicates(["node"])
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
                     "node", "copies", (F.col("block") > F.col("other")).alias("right"), "shingles"))
    compared = stored(by_group(whole, "bucket", _links(threshold), "node bigint, links bigint, low bigint"), "links")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("low").alias("b")))
    found = stored(sets.select("node", "copies", "first_id").join(links, "node", "left")
                   .join(classes, "node", "left")
                   .select("node", "first_id", F.coalesce("component", "node").alias("component"),
                           (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    first = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = stored(found.join(first, "component").select("node", "class_id", "n_links"), "classes")
    rows = features.select("doc_id", "size", "node")
    return (rows.where("size > 0").join(named, "node").select("doc_id", "class_id", "n_links")
            .union(rows.where("size = 0").select("doc_id", "doc_id", F.lit(0).cast("bigint"))))


def keep_one_of_each(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` without those that are near duplicates of one with a smaller ``doc_id``.

    Of repeated rows one stays.  Rows without ``doc_id`` stay too, unless their texts are equal.
    """
    classes = near_duplicates(documents, threshold)
    extra = classes.where("doc_id <> class_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(documents.columns)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the table ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of every text, its sketch, and a hash of the set as its identity."""
    for batch in batches:
        for block in arrays.blocks(arrays.lowered(batch.column("text"))):
            hashes, rows, _ = arrays.shingles(block)
            values, bounds = arrays.distinct_sets(hashes, rows, len(block))
            sizes = np.diff(bounds)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mix(values.astype(np.uint64), 1))])
            node = arrays.mix(total[bounds[1:]] - total[bounds[:-1]], 2)
            place = np.arange(len(values)) - np.repeat(bounds[:-1], sizes)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(block.first, len(block)),
                "node": pa.array(node.view(np.int64)),
                "size": pa.array(sizes.astype(np.int64)),
                "sketch": arrays.packed(values[place < SKETCH],
                                        np.concatenate([[0], np.cumsum(np.minimum(sizes, SKETCH))])),
                "shingles": arrays.packed(values, bounds)})


def _proposed(sets: DataFrame, runs: int) -> DataFrame:
    """Edges that connect all sets whose paths meet in a bucket and whose sketches are alike."""
    sketches = sets.select("node", "sketch")
    place = "node bigint, bucket bigint"
    at = sketches.withColumn("bucket", F.lit(0).cast("bigint")).mapInArrow(frugal(_follow(runs, 0)), place)
    edges = None
    for level in range(DEPTH + 1):
        at = stored(at.distinct() if level else at, "paths")
        sizes = stored(at.groupBy("bucket").agg(F.count("*").alias("sets"), F.min("node").alias("low"))
                       .where("sets > 1"), "buckets")
        small = at.join(sizes.where(F.col("sets") <= SMALL_BUCKET).select("bucket").hint("merge"), "bucket")
        small = small.join(sketches.hint("merge"), "node")
        found = stored(by_group(small, "bucket", _alike, "a bigint, b bigint"), "proposed")
        edges = found if edges is None else edges.union(found)
        large = at.join(sizes.where(F.col("sets") > SMALL_BUCKET), "bucket")
        if large.isEmpty():
            return edges
        at = large.select("node", "bucket").join(sketches, "node").mapInArrow(_follow(SPLITS, level + 1), place)
    return edges.union(large.select("node", "low"))


def _follow(runs: int, level: int) -> Callable:
    """Move every set, from the bucket where it stands, along ``runs`` of its shingles."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values, bounds = arrays.unpacked(batch.column("sketch"), np.uint32)
            here = batch.column("bucket").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for run in range(runs):
                salt = 1000 * level + run + 1
                order = arrays.mix(values ^ np.repeat(arrays.mix(here, salt), np.diff(bounds)), salt)
                chosen = np.minimum.reduceat(order, bounds[:-1])
                yield pa.record_batch({"node": batch.column("node"),
                                       "bucket": pa.array(arrays.mix(chosen ^ here, salt).view(np.int64))})
    return follow


def _alike(table: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Connect the sets of every bucket whose sketches are alike."""
    values, bounds = arrays.unpacked(table["sketch"], np.uint32)
    nodes = table["node"].to_numpy()
    sizes = np.diff(bounds)
    sketch = np.full((len(sizes), SKETCH), 0xFFFFFFFF, np.uint32)
    sketch[np.arange(SKETCH) < sizes[:, None]] = values
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.append(begins[1:], len(keys))
    last = np.repeat(ends, ends - begins)
    left, right = [], []
    at = np.arange(len(keys))
    for step in range(1, int((ends - begins).max())):  # every row with the one ``step`` further on in its bucket
        at = at[at + step < last[at]]
        for part in np.array_split(at, len(at) // 50_000 + 1):
            both = np.sort(np.concatenate([sketch[part], sketch[part + step]], axis=1), axis=1)
            padding = 2 * SKETCH - sizes[part] - sizes[part + step]
            common = (both[:, 1:] == both[:, :-1]).sum(axis=1) - np.maximum(padding - 1, 0)
            near = part[common >= ALIKE * (sizes[part] + sizes[part + step] - common)]
            left.append(near)
            right.append(near + step)
    low = lowest_linked(len(keys), np.concatenate([[0], *left]).astype(int), np.concatenate([[0], *right]).astype(int))
    moved = np.flatnonzero(low != np.arange(len(low)))
    yield pa.record_batch({"a": pa.array(nodes[moved]), "b": pa.array(nodes[low[moved]])})


def _links(threshold: float) -> Callable:
    """Count each set's links within its block pair, by whole sets, and find the smallest set they reach."""
    def compare(table: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        values, bounds = arrays.unpacked(table["shingles"], np.uint32)
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        side = table["right"].to_numpy()
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        links, low = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for first, end in zip(begins, np.append(begins[1:], len(keys))):
            sizes = np.diff(bounds[first:end + 1])
            common = overlaps(values[bounds[first]:bounds[end]], sizes)
            linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
            np.fill_diagonal(linked, False)
            right = side[first:end]
            if right.any():  # two blocks: pairs within either one are counted elsewhere
                linked &= right[:, None] != right[None, :]
            links[first:end] = linked @ copies[first:end]
            low[first:end] = first + lowest_linked(end - first, *np.nonzero(linked))
        yield pa.record_batch({"node": pa.array(nodes), "links": pa.array(links), "low": pa.array(nodes[low])})
    return compare


def overlaps(values: np.ndarray, sizes: np.ndarray, width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, given one after another.

    Values of one set alone are left out and the others are taken ``width`` at a
    time, so that memory depends on the number of sets, not on their lengths.
    """
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts > 1
    keep = shared[column]
    column, rows = (np.cumsum(shared) - 1)[column[keep]], np.repeat(np.arange(len(sizes)), sizes)[keep]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    out = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        grid = np.zeros((len(sizes), min(width, int(shared.sum()) - low)), np.float32)
        grid[rows[part], column[part] - low] = 1
        out += grid @ grid.T
    np.fill_diagonal(out, sizes)
    return out
