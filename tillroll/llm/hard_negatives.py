"""Hard negatives: vectors with another label that are nearly as close to an anchor as its positives.

An anchor is scored against all vectors, most of which are far off.  Vectors are
therefore cut into segments, and each segment's mean and deviation are stored.  The
inner product of two segments of length n is n times the product of their means, plus
or minus at most n times the product of their deviations.  Summed over the segments
this bounds the score.  One segment rules out some vectors, four segments some of
the rest, and so on; only what is left is scored exactly.

Anchors are taken in blocks of bounded size.  Each task keeps the best rows it has seen for
every anchor of a block, so what leaves a task does not grow with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_output_dir, stored

SEGMENTS = (1, 4, 16)
BLOCK_BYTES = 16 << 20  # of the anchors that tasks hold at a time
TILE = 2048             # vectors scored at a time, against a quarter as many anchors
LARGEST = 2.0**52       # scores up to here are exact


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each anchor and each of its closest rows with its label, the closest rows with another label that are not closer.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components are multiplied by ``scale`` and
    rounded down, and scores are their integer inner products; ties go by ``vec_id``.  A
    negative scores at least ``least_percent`` percent of the positive, and at most as much.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``;
    anchors without positives, and positives without negatives, have no row.

    Rows with a null id, label, vector or component, or with one that is not finite, take
    no part.  Of several rows with one id the smallest counts.  Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    known = (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
             .withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
             .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row")).select("vec_id", "row.*"))
    sizes = known.agg(F.max(F.size("embedding")), F.count_if("anchor")).first()
    width, anchors = -(-(sizes[0] or 1) // SEGMENTS[-1]) * SEGMENTS[-1], sizes[1]
    summed = stored(known.mapInArrow(_summaries(scale, width), "vec_id bigint, label bigint, anchor boolean, vector binary, summary binary"),
                    "vectors")

    target = new_output_dir(spark, "hard_negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    blocks = max(1, -(-anchors * width * 16 // block_bytes))
    for block in range(blocks):
        rows = summed.where("anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        held = _Vectors.read(rows, width)
        order = np.arange(len(rows))
        close = _Searches(order, held.ids, np.zeros(len(rows), np.int64), np.full(len(rows), -LARGEST), np.full(len(rows), LARGEST))
        found = _best(summed, held, close, True, positives, width).toArrow()
        at = np.searchsorted(np.sort(held.ids), found["anchor_id"].to_numpy())
        anchor, score = np.argsort(held.ids)[at], found["score"].to_numpy()
        # Shares are compared as integers: least * positive <= 100 * negative.
        far = _Searches(anchor, found["vec_id"].to_numpy(), score, -(-least_percent * score // 100), score)
        best = _best(summed, held, far, False, negatives, width)
        best.select("anchor_id", F.col("other_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    F.col("other_score").alias("positive_score"), F.col("score").alias("negative_score")).write.parquet(f"{target}/block={block}")
    return spark.read.schema(schema).parquet(target).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


@dataclass
class _Vectors:
    """Vectors with their ids and labels; ``summary`` has each level's means and deviations side by side."""

    ids: np.ndarray
    labels: np.ndarray
    exact: np.ndarray
    summary: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, width: int) -> _Vectors:
        def matrix(name: str, columns: int, kind: type) -> np.ndarray:
            data = b"".join(table.column(name).to_pylist())
            return np.frombuffer(data, kind).reshape(-1, columns).astype(np.float64)
        return cls(table.column("vec_id").to_numpy(), table.column("label").to_numpy(),
                   matrix("vector", width, np.float64), matrix("summary", 2 * sum(SEGMENTS), np.float32))

    def part(self, rows: np.ndarray | slice) -> _Vectors:
        return _Vectors(self.ids[rows], self.labels[rows], self.exact[rows], self.summary[rows])


@dataclass
class _Searches:
    """What is sought: rows scoring between ``low`` and ``high`` against the vector ``anchor``, on behalf of the row ``other_id``."""

    anchor: np.ndarray
    other_id: np.ndarray
    other_score: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _summaries(scale: int, width: int):
    """Rounded vectors with the means and deviations of their segments, both times the root of the segment's length."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().to_numpy().astype(np.int64)
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            row = np.repeat(np.arange(len(batch)), sizes)
            vectors = np.zeros((len(batch), width))
            vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(scale * values)
            keep = np.isfinite(vectors).all(axis=1)
            if not keep.any():
                continue
            vectors = vectors[keep]
            parts = []
            for count in SEGMENTS:
                cut = vectors.reshape(len(vectors), count, -1)
                root = cut.shape[2] ** 0.5
                parts += [cut.mean(axis=2) * root, cut.std(axis=2) * root]
            at = pa.array(np.flatnonzero(keep))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(at), "label": batch.column("label").take(at).cast(pa.int64()),
                "anchor": batch.column("anchor").take(at), "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
                "summary": pa.array([s.tobytes() for s in np.concatenate(parts, axis=1).astype(np.float32)], pa.binary())})
    return summarise


def _possible(anchors: _Vectors, rows: _Vectors, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors and rows that may score between ``low`` and ``high`` with each other, by finer and finer segments.

    Segments so short that their bounds cost over half as much as the scores are left out.
    """
    a, r, start = np.arange(len(anchors.ids)), np.arange(len(rows.ids)), 0
    for count in (n for n in SEGMENTS if 8 * n <= rows.exact.shape[1]):
        x, y = anchors.summary[a, start:start + 2 * count], rows.summary[r, start:start + 2 * count]
        start += 2 * count
        means, spread = x[:, :count] @ y[:, :count].T, x[:, count:] @ y[:, count:].T
        slack = 1 + 1e-5 * (np.abs(means) + spread)  # summaries are rounded
        fits = (means + spread + slack >= low[a, None]) & (means - spread - slack <= high[a, None])
        a, r = a[fits.any(axis=1)], r[fits.any(axis=0)]
        if not len(a) or not len(r):
            break
    return a, r


def _best(vectors: DataFrame, anchors: _Vectors, searches: _Searches, same_label: bool, most: int, width: int) -> DataFrame:
    """The ``most`` best rows for every search: anchor_id, other_id, other_score, vec_id, score and rank."""
    order = np.argsort(searches.anchor, kind="stable")
    searches = _Searches(*(getattr(searches, f)[order] for f in ("anchor", "other_id", "other_score", "low", "high")))
    count = len(anchors.ids)
    first = np.searchsorted(searches.anchor, np.arange(count + 1))
    low, high = np.full(count, np.inf), np.full(count, -np.inf)
    np.minimum.at(low, searches.anchor, searches.low)
    np.maximum.at(high, searches.anchor, searches.high)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 3), np.int64)  # search, score, vec_id
        least = low.copy()
        for batch in batches:
            whole = _Vectors.read(batch, width)
            for start in range(0, len(whole.ids), TILE):
                rows = whole.part(slice(start, start + TILE))
                found = [best]
                for begin in range(0, count, TILE // 4):
                    some = slice(begin, begin + TILE // 4)
                    part = anchors.part(some)
                    a, r = _possible(part, rows, least[some], high[some])
                    scores = part.exact[a] @ rows.exact[r].T
                    fits = (scores >= least[some][a, None]) & (scores <= high[some][a, None])
                    fits &= (part.labels[a, None] == rows.labels[r]) == same_label
                    i, j = np.nonzero(fits)
                    score, anchor, row = scores[i, j].astype(np.int64), a[i] + begin, r[j]
                    sizes = first[anchor + 1] - first[anchor]
                    pair = np.repeat(np.arange(len(anchor)), sizes)
                    wanted = first[anchor][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    ok = (score[pair] >= searches.low[wanted]) & (score[pair] <= searches.high[wanted])
                    ok &= rows.ids[row[pair]] != anchors.ids[anchor[pair]]
                    found.append(np.stack([wanted[ok], score[pair[ok]], rows.ids[row[pair[ok]]]], axis=1))
                best = _first(np.concatenate(found), most)
                if same_label:  # one search an anchor: rows below its worst result so far are no use
                    full = best[most - 1:][best[most - 1:, 0] == best[:len(best) - most + 1, 0]]
                    least[searches.anchor[full[:, 0]]] = full[:, 1]
        if len(best):
            yield pa.record_batch({
                "anchor_id": pa.array(anchors.ids[searches.anchor[best[:, 0]]]), "other_id": pa.array(searches.other_id[best[:, 0]]),
                "other_score": pa.array(searches.other_score[best[:, 0]]), "vec_id": pa.array(best[:, 2]), "score": pa.array(best[:, 1])})

    found = vectors.select("vec_id", "label", "vector", "summary").mapInArrow(
        search, "anchor_id bigint, other_id bigint, other_score bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "other_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _first(rows: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` best rows of each search, in order."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    begins = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - begins < most]
