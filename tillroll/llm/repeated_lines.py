"""Removal of lines that occur in several documents, wherever they are not the first.

Most lines occur once, and moving them all to find the few that do not would
cost as much as moving the corpus.  So each task notes its lines in two Bloom
filters, one for lines seen once and one for lines seen in a second document.
Merged over all tasks, a bit set in two tasks' first filters is set in the second
one too.  Only lines that the second filter knows are then compared by their
digests, which decides which of them are repeated and which document keeps them.

The filters have a fixed size.  In a corpus too large for them more lines are
compared than need be; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import stored

FILTER_WORDS = 1 << 22  # of 64 bits: 32 MB a filter, enough for a hundred million different lines
BITS = 4                # that a line sets in its word
SPACE = b" \t\n\v\f\r"
NO_ID = 2**63 - 1       # rows without an id count as the last document


def line_digests(text: str | None, least: int) -> list[bytes | None]:
    """A digest for each line of ``text``, or None for lines too short to count.

    White space at both ends and the case of A-Z make no difference.
    """
    found = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip(SPACE).lower()
        long = len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)
        found.append(hashlib.blake2b(key, digest_size=16).digest() if long else None)
    return found


class SeenTwice:
    """A pair of Bloom filters: what was seen, and what was seen by two documents."""

    def __init__(self, words: int) -> None:
        self.once, self.twice = np.zeros(words, np.uint64), np.zeros(words, np.uint64)

    @classmethod
    def unpacked(cls, words: int, twice: bytes, once: bytes | None = None) -> SeenTwice:
        """Filters as ``packed`` wrote them."""
        seen = cls(words)
        for name, data in (("once", once), ("twice", twice)):
            if data:
                setattr(seen, name, np.frombuffer(pa.decompress(data, words * 8, "zstd", asbytes=True), np.uint64).copy())
        return seen

    def places(self, digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The word of each digest and its bits there."""
        parts = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        bits = np.zeros(len(parts), np.uint64)
        for k in range(BITS):
            bits |= np.uint64(1) << (parts[:, 1] >> np.uint64(6 * k) & np.uint64(63))
        return (parts[:, 0] % np.uint64(len(self.once))).astype(np.int64), bits

    def add(self, digests: list[bytes]) -> None:
        """Note lines, each as often as documents hold it."""
        word, bits = self.places(digests)
        order = np.lexsort((bits, word))
        word, bits = word[order], bits[order]
        same = np.append(False, (word[1:] == word[:-1]) & (bits[1:] == bits[:-1]))
        again = same | (self.once[word] & bits == bits)
        np.bitwise_or.at(self.twice, word[again], bits[again])
        np.bitwise_or.at(self.once, word, bits)

    def knows(self, digests: list[bytes]) -> np.ndarray:
        """Whether two documents seem to have each line; never false if they do."""
        word, bits = self.places(digests)
        return self.twice[word] & bits == bits

    def merge(self, other: SeenTwice) -> None:
        self.twice |= other.twice | (self.once & other.once)
        self.once |= other.once

    def packed(self) -> pa.RecordBatch:
        return pa.record_batch({name: pa.array([pa.compress(words, "zstd", asbytes=True)], pa.binary())
                                for name, words in (("once", self.once), ("twice", self.twice))})


def remove_repeated_lines(documents: DataFrame, least: int = 10, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Drop from each ``text`` the lines that a document with a smaller ``doc_id`` has too.

    Replaces or adds ``kept`` (the other lines, joined), ``n_lines`` (before) and ``n_dropped``; other
    columns stay.  Lines of fewer than ``least`` characters always stay, and so do lines
    repeated within one document only.  A null text counts as one empty line.  Rows with
    the same ``doc_id`` are one document; rows without one are together the last.
    ``filter_words`` is the size of each filter in 64-bit words.
    """
    added = ["kept", "n_lines", "n_dropped"]
    columns = [c for c in documents.columns if c not in added]
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("bigint").alias("place"), F.xxhash64("text").alias("text_key"), "text")
    repeated = stored(_suspects(texts, _seen_twice(texts, least, filter_words), least, filter_words), "suspected_lines")
    first = stored(repeated.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                   .where("first < last").select("digest", "first"), "repeated_lines")
    dropped = stored(repeated.join(first, "digest").where("place > first").groupBy("place", "text_key").agg(
        F.collect_set("digest").alias("digests")), "dropped_lines")

    rows = documents.select(F.struct(*columns).alias("row"), "text", F.coalesce("doc_id", F.lit(NO_ID)).cast("bigint").alias("place"),
                            F.xxhash64("text").alias("text_key")).join(dropped, ["place", "text_key"], "left")
    rows = rows.select("row", "text", "digests")
    schema = rows.select("row").schema.add("kept", "string").add("n_lines", "long").add("n_dropped", "long")
    return rows.mapInArrow(_without(least), schema).select("row.*", *added)


def _seen_twice(texts: DataFrame, least: int, words: int) -> bytes:
    """The filter of lines that seem to be in two documents, packed.  Its size does not depend on the corpus."""
    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            digests = []
            for text in batch.column("text"):
                digests.extend({d for d in line_digests(text.as_py(), least) if d})
            if digests:
                seen = seen or SeenTwice(words)
                seen.add(digests)
        if seen:
            yield seen.packed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            for once, twice in zip(batch.column("once"), batch.column("twice")):
                other = SeenTwice.unpacked(words, twice.as_py(), once.as_py())
                if seen:
                    seen.merge(other)
                else:
                    seen = other
        if seen:
            yield seen.packed()

    schema = "once binary, twice binary"
    filters = stored(texts.select("text").mapInArrow(note, schema), "line_filters")
    groups = max(1, round(filters.count() ** 0.5))
    whole = filters.repartition(groups).mapInArrow(merge, schema).coalesce(1).mapInArrow(merge, schema).select("twice").first()
    return whole["twice"] if whole else b""


def _suspects(texts: DataFrame, twice: bytes, least: int, words: int) -> DataFrame:
    """Lines that the filter knows, with the document that they are in."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SeenTwice.unpacked(words, twice)
        for batch in batches:
            digests, row = [], []
            for i, text in enumerate(batch.column("text")):
                new = {d for d in line_digests(text.as_py(), least) if d}
                digests.extend(new)
                row.extend([i] * len(new))
            if digests:
                hit = np.flatnonzero(known.knows(digests))
                at = pa.array(np.array(row)[hit])
                yield pa.record_batch({"place": batch.column("place").take(at), "text_key": batch.column("text_key").take(at),
                                       "digest": pa.array([digests[i] for i in hit], pa.binary())})
    return texts.mapInArrow(find, "place bigint, text_key bigint, digest binary").distinct()


def _without(least: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], np.zeros((len(batch), 2), np.int64)
            for i, (text, digests) in enumerate(zip(batch.column("text"), batch.column("digests"))):
                text = text.as_py() or ""
                lines = text.count("\n") + 1
                if digests.is_valid:
                    gone = set(digests.as_py())
                    left = [line for line, d in zip(text.split("\n"), line_digests(text, least)) if d not in gone]
                    text, counts[i, 1] = "\n".join(left), lines - len(left)
                kept.append(text)
                counts[i, 0] = lines
            yield pa.record_batch([batch.column("row"), pa.array(kept, pa.string()), *(pa.array(c) for c in counts.T)],
                                  ["row", "kept", "n_lines", "n_dropped"])
    return drop


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text of the table ``documents`` without lines that an earlier document has."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
