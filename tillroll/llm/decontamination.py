"""Benchmark items inside long documents, by MinHash containment search.

A short item is a tiny part of a long document, so the MinHash values of whole
documents would not show it.  Items are therefore partitioned by size, and for
every partition documents are cut into overlapping windows about as long as
its items, one of which holds any item whole.  A window and an item that agree
in a MinHash value make the document a candidate; the share of the item's
five-word shingles that the whole document holds then decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.storage import frugal

HASHES = 32            # MinHash values; the least alike window of a match shares each with a chance of 1 in 3
GROWTH = math.sqrt(2)  # of item sizes from one partition to the next
ITEMS_AT_ONCE = 50_000  # items travel with the tasks in blocks of so many; more items take more passes


def find_contamination(documents: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``threshold``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id`` and ``containment``, the share of the item's distinct
    five-word shingles (in lower case) that occur in the document.  Items of
    fewer than five words, null or empty ones are never found.  Repeated rows
    on either side give repeated pairs.  Other columns are ignored.
    """
    spark = documents.sparkSession
    items = items.select("item_id", "text").where("text IS NOT NULL")
    passes = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == number).collect()
        item_ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                         items.select(F.lit(0).alias("item"), "item_id").schema)
        pairs = documents.select("doc_id", "text").mapInArrow(
            frugal(_search([r["text"] for r in rows], threshold)), "doc_id bigint, item int, containment double")
        pairs = pairs.join(F.broadcast(item_ids), "item").select("doc_id", "item_id", "containment")
        found = pairs if found is None else found.union(pairs)
    return found


def without_contamination(documents: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` without those that hold an item.  Rows without ``doc_id`` stay."""
    found = find_contamination(documents, items, threshold).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the table ``benchmark`` found in the table ``documents``."""
    return find_contamination(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))


def _search(texts: list[str], threshold: float):
    block = next(arrays.blocks(arrays.lowered(pa.array(texts, pa.string())), limit=1 << 40), None)
    values, bounds = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    if block is not None:
        hashes, rows, starts = arrays.shingles(block)
        words = np.bincount(block.rows(arrays.words(block)[0]), minlength=len(block))
        long_enough = words[rows] >= 5
        order = np.lexsort((hashes[long_enough], rows[long_enough]))
        values, rows = hashes[long_enough][order], rows[long_enough][order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
        values, rows = values[new], rows[new]
        bounds = np.searchsorted(rows, np.arange(len(block) + 1))
    sizes = np.diff(bounds)
    partitions = []
    level = np.ceil(np.log(np.maximum(sizes, 1)) / np.log(GROWTH)).astype(int)
    for k in np.unique(level[sizes > 0]):
        members = np.flatnonzero((level == k) & (sizes > 0))
        tables = []
        for salt in range(HASHES):
            low = np.minimum.reduceat(arrays.mix(values, salt + 1), bounds[:-1][sizes > 0])[level[sizes > 0] == k]
            order = np.argsort(low, kind="stable")
            tables.append((arrays.HashIndex(np.unique(low)), low[order], members[order]))
        partitions.append((max(1, math.ceil(GROWTH ** k / 2)), tables))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.blocks(arrays.lowered(batch.column("text"))):
                hashes, rows, _ = arrays.shingles(block)
                candidates = [np.zeros((0, 2), np.int64)]
                cuts = []
                for half, _ in partitions:
                    begins = np.searchsorted(rows, np.arange(len(block)))
                    first = (np.arange(len(rows)) - begins[rows]) % half == 0
                    cuts.append(np.flatnonzero(first))
                for salt in range(HASHES if len(rows) else 0):
                    mixed = arrays.mix(hashes, salt + 1)
                    for cut, (_, tables) in zip(cuts, partitions):
                        low = np.minimum.reduceat(mixed, cut)
                        text = rows[cut]
                        window = low.copy()  # three parts of half the largest item's size
                        for step in (1, 2):
                            same = text[step:] == text[:-step]
                            window[:-step][same] = np.minimum(window[:-step][same], low[step:][same])
                        index, keys, members = tables[salt]
                        hit = np.flatnonzero(index.find(window) >= 0)
                        a, b = (np.searchsorted(keys, window[hit], side) for side in ("left", "right"))
                        place = np.arange(int((b - a).sum())) + np.repeat(a - np.cumsum(b - a) + b - a, b - a)
                        candidates.append(np.stack([np.repeat(text[hit], b - a), members[place]], axis=1))
                pairs = np.unique(np.concatenate(candidates), axis=0)
                share = np.zeros(len(pairs))
                at = np.searchsorted(rows, np.arange(len(block) + 1))
                for i, (row, item) in enumerate(pairs.tolist()):
                    wanted = values[bounds[item]:bounds[item + 1]]
                    share[i] = np.isin(wanted, hashes[at[row]:at[row + 1]]).mean()
                pairs, share = pairs[share >= threshold], share[share >= threshold]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(block.first + pairs[:, 0])),
                    "item": pa.array(pairs[:, 1].astype(np.int32)), "containment": pa.array(share)})
    return search
