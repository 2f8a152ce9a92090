"""Removal of long passages that occur more than once in a corpus, with a run-length suffix index.

Every byte that a repeated string of a given length covers is removed, wherever
and however often the string occurs.

A corpus is far too large for one index, so strings that may be equal are
brought together first.  Every window of that length is named by the smallest
hash among the short strings in it, its anchor; equal windows have equal
anchors.  Consecutive windows with one anchor form a stretch.  A stretch that
occurs twice is repeated as a whole.  Different stretches with the same anchor
may still share windows: these are indexed together.  The index is a
Burrows-Wheeler transform in runs of equal letters, with the text positions and
match lengths at the ends of the runs only.  Matching statistics stream from
there: one letter on, the longest match is one letter shorter, until the next
run end.  Windows whose match is long enough are repeated.

A line that thousands of texts share makes a crowded anchor: all its surroundings
would go into one index.  Those surroundings are then taken as texts of their own and
treated in the same way, except that strings which many of them have are
anchors only where there is no other.  What is left together is more and more alike.

Passages can also be measured in words.  Each word then becomes a code of fixed
length, and strings of that many codes are sought in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.storage import by_group, frugal
from tillroll.session import stored

ANCHOR = 32              # bytes of the strings that may be anchors
INDEX_BYTES = 400_000    # text that is indexed at a time
CROWD = 1500             # stretches with one anchor that are indexed together; more get new anchors
COMMON = 16              # a string in one of so many stretches of a crowded anchor is common ...
MOST_COMMON = 200_000    # ... if it is among so many that are in the most stretches
DEEPEST = 12             # times that a stretch gets a new anchor
CODE = 5                 # ASCII characters that stand for a word: 35 bits of its hash


def remove_repeated_text(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove from each ``text`` of ``documents`` all bytes within strings of ``length`` bytes that start anywhere else too.

    Replaces or adds ``kept`` (the remaining UTF-8 bytes, joined), ``n_bytes``, ``n_removed`` and ``n_spans``
    (longest runs of removed bytes); other columns stay.  Matches may overlap but
    never cross documents, and are judged on the input.  A null text counts as
    empty.  A repeated row is a copy, so a text of ``length`` bytes or more in it
    is removed.
    """
    return _without(documents, _repeated_runs(_keyed(documents), length), _cut())


def remove_repeated_passages(documents: DataFrame, words: int = 51) -> DataFrame:
    """Remove from each ``text`` of ``documents`` all passages of at least ``words`` words that start anywhere else too.

    Words are what white space separates; in scripts without spaces every
    character counts as one.  They are compared as they are written, the white
    space between them is not.  That after a passage goes with it.  The columns are those of
    ``remove_repeated_text``, and copies, null texts and overlaps are treated alike.
    """
    coded = _keyed(documents).mapInArrow(frugal(_coded), "text binary, text_key bigint")
    return _without(documents, _repeated_runs(coded, CODE * words), _cut(words))


def _keyed(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(text.cast("binary").alias("text"), F.xxhash64(text).alias("text_key"))


def _repeated_runs(texts: DataFrame, length: int, common: np.ndarray = np.zeros(0, np.uint64), depth: int = 0) -> DataFrame:
    """``runs``, sorted pairs of ``begin`` and ``end``, for each ``text_key`` whose ``text`` has repeated strings.

    ``common`` has the hashes of strings that make poor anchors.
    """
    stretches = stored(texts.where(F.octet_length("text") >= length).mapInArrow(
        frugal(_stretches(length, common, depth)), "text_key bigint, start bigint, size bigint, anchor bigint, stretch bigint"), "stretches")
    distinct = stored(stretches.groupBy("anchor", "stretch").agg(
        F.count("*").alias("times"), F.min("text_key").alias("text_key"), F.min_by("start", "text_key").alias("start"),
        F.first("size").alias("size")), "stretches")
    groups = stored(distinct.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1"), "anchors")
    whole = distinct.where("times > 1").select(
        "anchor", "stretch", F.lit(0).cast("bigint").alias("first"), (F.col("size") - length).alias("last"))

    wanted = stored(distinct.join(groups, "anchor"), "wanted")
    places = wanted.groupBy("text_key").agg(F.collect_list(F.struct(
        "anchor", "stretch", "start", "size", "times", "members")).alias("places"))
    bodies = stored(texts.join(places, "text_key").dropDuplicates(["text_key"]).select(
        "text", F.explode("places").alias("place")).select("place.*", F.substring(
            "text", F.col("place.start").cast("int") + 1, F.col("place.size").cast("int")).alias("bytes")), "bodies")
    together = F.col("members") <= CROWD if depth < DEEPEST else F.lit(True)
    matched = by_group(bodies.where(together), "anchor", _shared_windows(length),
                       "anchor bigint, stretch bigint, first bigint, last bigint")
    repeated = stored(whole.union(matched), "repeated")
    crowded = bodies.where(~together).withColumn("text_key", F.xxhash64("anchor", "stretch"))
    if not crowded.isEmpty():
        seen = crowded.mapInArrow(frugal(_common_strings), "hash bigint, times bigint").groupBy("hash").agg(F.sum("times").alias("times"))
        strings = seen.orderBy(F.col("times").desc(), "hash").limit(MOST_COMMON).toArrow()["hash"].to_numpy().view(np.uint64)
        inner = _repeated_runs(crowded.select(F.col("bytes").alias("text"), "text_key"), length, np.union1d(common, strings), depth + 1)
        repeated = repeated.union(crowded.select("anchor", "stretch", "text_key").join(inner, "text_key").select(
            "anchor", "stretch", F.explode("runs").alias("run")).select(
                "anchor", "stretch", F.col("run.begin").alias("first"), (F.col("run.end") - length).alias("last")))
    runs = stretches.join(repeated, ["anchor", "stretch"]).select(
        "text_key", (F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end"))
    return stored(runs.distinct().groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("runs")),
                  "runs")


def _without(documents: DataFrame, runs: DataFrame, cut: Callable) -> DataFrame:
    """``documents`` with what ``cut`` leaves of each text, and its counts."""
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    columns = [c for c in documents.columns if c not in added]
    rows = documents.select(F.struct(*columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text")).join(runs, "text_key", "left").select("row", "text", "runs")
    schema = rows.select("row").schema
    for name, kind in zip(added, ("binary", "long", "long", "long")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(frugal(cut), schema).select("row.*", *added)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text of the table ``documents`` without repeated strings of 400 bytes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_text(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width + width, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    parts = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _stretches(length: int, common: np.ndarray, depth: int):
    rare = np.uint64(2**63 - 1)
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = arrays.HashIndex(common)
        for batch in batches:
            for block in arrays.blocks(batch.column("text")):
                if len(block.data) < length:
                    continue
                prefix = block.prefix_hash()
                short = np.arange(len(block.data) - ANCHOR + 1)
                hashes = arrays.span_hash(prefix, short, short + ANCHOR)
                if depth:  # a new order, in which common strings come last
                    hashes = arrays.mix(hashes, depth) & rare | (index.find(hashes) >= 0).astype(np.uint64) << np.uint64(63)
                anchor = _sliding(hashes, length - ANCHOR + 1)
                left = np.repeat(block.bounds[1:], np.diff(block.bounds))[:len(anchor)] - np.arange(len(anchor))
                inside = left >= length
                # The first place of the smallest hash counts, so repetition within a text makes new stretches too.
                change = (anchor[1:] != anchor[:-1]) | (hashes[:len(anchor) - 1] == anchor[:-1])
                new, last = inside.copy(), inside.copy()
                new[1:] &= change | ~inside[:-1]
                last[:-1] &= change | ~inside[1:]
                starts, ends = np.flatnonzero(new), np.flatnonzero(last) + length
                rows = block.rows(starts)
                yield pa.record_batch({
                    "text_key": batch.column("text_key").take(pa.array(block.first + rows)),
                    "start": pa.array(starts - block.bounds[rows]), "size": pa.array(ends - starts),
                    "anchor": pa.array(anchor[starts].view(np.int64)),
                    "stretch": pa.array(arrays.span_hash(prefix, starts, ends).view(np.int64))})
    return find


def _shared_windows(length: int):
    """Runs of windows, among stretches with the same anchor, that occur in another place."""
    def match(table: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        data, bounds = arrays.unpacked(table["bytes"], np.uint8)
        groups = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        first = 0
        while first < len(groups) - 1:
            last = int(np.searchsorted(bounds[groups], bounds[groups[first]] + INDEX_BYTES, side="right")) - 1
            last = min(len(groups) - 1, max(last, first + 1))
            a, b = groups[first], groups[last]
            first = last
            part = bounds[a:b + 1] - bounds[a]
            repeated = matching_statistics(data[bounds[a]:bounds[b]], part) >= length
            edge = np.diff(repeated.astype(np.int8), prepend=0, append=0)
            edge_at = np.flatnonzero(edge == 1)
            stretch = np.searchsorted(part, edge_at, side="right") - 1
            ends = np.flatnonzero(edge == -1) - 1
            yield pa.record_batch({
                "anchor": table["anchor"].combine_chunks().take(pa.array(a + stretch)),
                "stretch": table["stretch"].combine_chunks().take(pa.array(a + stretch)),
                "first": pa.array(edge_at - part[stretch]), "last": pa.array(ends - part[stretch])})
    return match


def matching_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest string there that also starts at another position.

    ``data`` holds different texts one after another, text i being data[bounds[i]:bounds[i + 1]];
    matches end with their texts.
    """
    n, count = len(data), len(bounds) - 1
    text = np.repeat(np.arange(count), np.diff(bounds))
    left = bounds[1:][text] - np.arange(n)

    # Suffix order by doubling; a text's end comes before any letter, and ends are in the order of texts.
    key = np.zeros(n, np.uint64)
    for k in range(min(8, n)):
        letter = np.zeros(n, np.uint64)
        letter[:n - k] = np.where(left[:n - k] > k, data[k:].astype(np.uint64) + np.uint64(1), np.uint64(0))
        key |= letter << np.uint64(8 * (7 - k))
    ranks, width = [], 8
    while True:
        order = np.argsort(key)
        new = np.ones(n, bool)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        ranks.append((width, rank))
        if new.all():
            break
        follows = text.copy()
        more = np.flatnonzero(left > width)
        follows[more] = rank[more + width] + count
        key = rank * (n + count) + follows
        width *= 2

    # Runs of the transform; only at their borders are match lengths worked out.
    before = np.where(left == np.diff(bounds)[text], 256 + text, np.append(0, data[:-1]))[order]
    border = np.flatnonzero(before[1:] != before[:-1]) + 1
    a, b = order[border], order[border - 1]
    most = np.minimum(left[a], left[b])
    match = np.zeros(len(border), np.int64)
    for size, rank in reversed(ranks):
        fits = np.flatnonzero(match + size <= most)
        same = fits[rank[a[fits] + match[fits]] == rank[b[fits] + match[fits]]] if len(fits) else fits
        while len(same):
            match[same] += size
            same = same[match[same] + size <= most[same]]
            same = same[rank[a[same] + match[same]] == rank[b[same] + match[same]]]
    live = np.arange(len(border))
    while len(live):
        live = live[match[live] < most[live]]
        live = live[data[a[live] + match[live]] == data[b[live] + match[live]]]
        match[live] += 1

    longest = np.zeros(n, np.int64)
    for samples in (np.append(a, order[0]), np.append(b, order[-1])):  # first and last suffixes of the runs
        known = np.zeros(n, np.int64)
        known[samples] = np.append(match, 0)
        at = np.zeros(n, np.int64)
        at[samples] = samples
        at = np.maximum.accumulate(at)
        longest = np.maximum(longest, known[at] - np.arange(n) + at)
    return longest


def _common_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of short strings that many stretches of an anchor have, among those that a task sees together."""
    for batch in batches:
        order = np.argsort(batch.column("anchor").to_numpy(), kind="stable")
        for first in range(0, len(order), 1000):
            rows = batch.take(pa.array(order[first:first + 1000]))
            data, bounds = arrays.unpacked(rows.column("bytes"), np.uint8)
            block = arrays.Block(0, data, bounds)
            counts = np.maximum(np.diff(bounds) - ANCHOR + 1, 0)
            row = np.repeat(np.arange(len(rows)), counts)
            at = bounds[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = arrays.span_hash(block.prefix_hash(), at, at + ANCHOR)
            anchors, group = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)
            # One row for each stretch and string, then one for each anchor and string.
            sort = np.lexsort((row, hashes, group[row]))
            hashes, row = hashes[sort], row[sort]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))
            hashes, owner = hashes[new], group[row[new]]
            begins = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
            times = np.diff(np.append(begins, len(hashes)))
            often = times >= np.maximum(2, np.bincount(group)[owner[begins]] / COMMON)
            yield pa.record_batch({"hash": pa.array(hashes[begins[often]].view(np.int64)), "times": pa.array(times[often])})


def _spaced_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of texts given one after another; a character of a script without spaces is a word."""
    after = np.append(data[1:], 0)
    alone = ((data >= 0xE3) & (data <= 0xE9)                                      # Chinese and Japanese
             | (data == 0xF0) & (after >= 0xA0)
             | (data == 0xE0) & (after >= 0xB8)                                   # Thai, Lao and Tibetan
             | (data == 0xE1) & np.isin(after, [0x80, 0x81, 0x82, 0x9E, 0x9F]))   # Burmese and Khmer
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    first[:-1] |= alone
    at = np.flatnonzero(alone)
    first[at + np.where(data[at] == 0xF0, 4, 3)] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (first[1:] | ~np.append(inside[1:], False))) + 1
    return starts, ends


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a code of fixed length in the place of every word."""
    for batch in batches:
        for block in arrays.blocks(batch.column("text")):
            starts, ends = _spaced_words(block.data, block.bounds)
            hashes = arrays.span_hash(block.prefix_hash(), starts, ends)
            codes = np.stack([hashes >> np.uint64(57 - 7 * k) & np.uint64(127) for k in range(CODE)], axis=1)
            yield pa.record_batch({
                "text": arrays.packed(codes.astype(np.uint8).ravel(), CODE * np.searchsorted(starts, block.bounds)),
                "text_key": batch.column("text_key").slice(block.first, len(block))})


def _in_bytes(text: bytes, runs: list[dict], words: int) -> list[dict]:
    """Where runs of coded words lie in the text, up to the next word; parts of codes at their edges do not count."""
    starts, _ = _spaced_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    starts = np.append(starts, len(text)).tolist()
    whole = [(-(-run["begin"] // CODE), run["end"] // CODE) for run in runs]
    return [{"begin": starts[a], "end": starts[b]} for a, b in whole if b - a >= words]


def _cut(words: int = 0) -> Callable:
    """Remove sorted runs from texts: runs of bytes, or of coded words if ``words``, their least number, is given."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], np.zeros((len(batch), 3), np.int64)
            for i, (text, runs) in enumerate(zip(batch.column("text"), batch.column("runs"))):
                text, runs = text.as_buffer().to_pybytes(), runs.as_py() or []
                if runs and words:
                    runs = _in_bytes(text, runs, words)
                parts, end, spans, removed = [], 0, 0, 0
                for run in runs:
                    if run["begin"] > end or not spans:
                        spans += 1
                        parts.append(text[end:run["begin"]])
                        end = run["begin"]
                    removed += max(0, run["end"] - end)
                    end = max(end, run["end"])
                kept.append(b"".join([*parts, text[end:]]))
                counts[i] = len(text), removed, spans
            yield pa.record_batch([batch.column("row"), pa.array(kept, pa.binary()), *(pa.array(c) for c in counts.T)],
                                  ["row", "kept", "n_bytes", "n_removed", "n_spans"])
    return cut
