"""Token ids of documents in compressed files that can be read one document at a time.

Every document's ids are compressed on their own with a Zstandard dictionary
that all documents share, so short documents compress well and can still be
read without their neighbours.  A folder of such files holds

* ``dictionary``: one row with the dictionary, its SHA-256 hash and the width
  of an id in bytes;
* ``blocks``: rows of up to ``BLOCK_DOCUMENTS`` consecutive documents in ascending
  order of ``doc_id``: their compressed ids one after another (``data``), the index
  of ids, token counts and end offsets, and the hash of the dictionary needed.

The files are Parquet, so Spark writes and reads them on any store, and a
search for a document skips blocks by their first and last ``doc_id``.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.resources import BYTE_BPE, vocabulary_file
from tillroll.llm.unit_cache import UnitCache
from tillroll.session import new_output_dir, stored

BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 500  # the dictionary is trained on so many documents ...
SAMPLE_IDS = 2048       # ... and so many ids of each

_BLOCKS = ("part int, block int, first_doc_id bigint, last_doc_id bigint, tokens_before bigint, n_tokens bigint, "
           "dictionary_hash string, doc_ids binary, counts binary, ends binary, data binary")


def write_token_files(documents: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode every row of ``documents`` (``doc_id``, ``text``) and write the ids to a new folder ``path``.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer with the usual split
    into words, numbers, signs and spaces.  ``end_id`` closes every document.
    A null or empty text has only ``end_id``.  The name of an added token in a text
    becomes that token.  Rows without ``doc_id`` come first; repeated rows are
    stored each.  Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    sample = documents.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(
        F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    encoded = documents.join(F.broadcast(sample), "doc_id").mapInArrow(_encoder(tokenizer, end_id, None), _FRAMES)
    width = 2 if _vocabulary_size(tokenizer) <= 1 << 16 and end_id < 1 << 16 else 4
    dictionary = _train([np.frombuffer(r[0], np.uint32)[:SAMPLE_IDS].astype(f"<u{width}").tobytes()
                         for r in encoded.select(F.expr(f"substring(frame, 1, {4 * SAMPLE_IDS})")).collect()])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, width, bytearray(dictionary))], "dictionary_hash string, width int, dictionary binary"
                          ).write.parquet(f"{path}/dictionary")
    frames = stored(documents.mapInArrow(_encoder(tokenizer, end_id, (dictionary, width)), _FRAMES), "frames")
    (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens")
     .mapInArrow(_pack(name), _BLOCKS).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Read what ``write_token_files`` wrote: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids
    of all documents before.  With ``doc_ids``, only blocks that may hold one
    of them are read and only those documents are decompressed.
    """
    dictionaries = {r[0]: (bytes(r[2]), r[1]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))  # one row for each file written
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    if doc_ids is not None:
        near = F.lit(False)
        for i in doc_ids:
            near |= F.lit(i).between(F.col("first_doc_id"), F.col("last_doc_id"))
        blocks = blocks.where(near)
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    return (blocks.join(F.broadcast(parts), "part")
            .select("part_start", "tokens_before", "dictionary_hash", "doc_ids", "counts", "ends", "data")
            .mapInArrow(_unpack(dictionaries, wanted), "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def documents_as_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table ``documents`` as token files, read them back and describe each document's ids."""
    path = new_output_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, vocabulary_file(BYTE_BPE), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


_FRAMES = "doc_id bigint, n_tokens bigint, frame binary"


def independent_parts(block: arrays.Block, added: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of parts of the texts that the tokenizer encodes alike on their own.

    The tokenizer never merges across the borders between words, numbers, signs
    and white space.  Texts are cut at those borders that ASCII and Latin-1
    letters make plain; what lies between may hold further borders.  Each name
    of an ``added`` token is a part, and the text on either side ends there.
    """
    bounds, names = block.bounds, np.zeros((0, 2), np.int64)
    if added:
        pattern = b"|".join(re.escape(x.encode()) for x in sorted(added, key=len, reverse=True))
        names = np.array([x.span() for x in re.finditer(pattern, block.data.tobytes())], np.int64).reshape(-1, 2)
        names = names[block.rows(names[:, 0]) == block.rows(names[:, 1] - 1)]
        bounds = np.union1d(bounds, names)
    data = np.concatenate([block.data, np.zeros(1, np.uint8)])
    after = np.append(data[1:], 0)
    upper = data & 0xDF
    ascii_letter = (upper >= 65) & (upper <= 90) & (data < 128)
    latin = (data == 0xC3) & (after != 0x97) & (after != 0xB7)
    letter_starts = ascii_letter | latin
    letter_ends = ascii_letter.copy()
    letter_ends[1:] |= latin[:-1]
    space = (data == 32) | (data >= 9) & (data <= 13)
    sign = (data > 32) & (data < 127) & ~ascii_letter
    visible = letter_starts | sign
    cut = np.zeros(len(data), bool)
    cut[1:] = (letter_ends[:-1] & (sign | space)[1:]                          # end of a word
               | sign[:-1] & (data[:-1] != 39) & letter_starts[1:]            # a word after a sign, but 's and the like
               | sign[:-1] & space[1:]
               | space[:-1] & (data[:-1] != 32) & visible[1:])
    follows = visible[1:].copy()
    follows[bounds[bounds > 0] - 1] = False
    cut[:-1] |= space[:-1] & follows                                          # the last space goes with what follows
    for a, b in names.tolist():
        cut[a:b] = False
    cut[bounds] = True
    starts = np.flatnonzero(cut[:-1])
    return starts, np.append(starts[1:], len(block.data)) if len(starts) else starts


def _vocabulary_size(tokenizer: bytes) -> int:
    from tokenizers import Tokenizer
    return Tokenizer.from_str(tokenizer.decode()).get_vocab_size()


def _encoder(tokenizer: bytes, end_id: int, shared: tuple[bytes, int] | None):
    """Encode texts; compress the ids if a dictionary is given."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer
        library = Tokenizer.from_str(tokenizer.decode())
        added = [x.content for x in library.get_added_tokens_decoder().values()]

        def ids_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = data.tobytes()
            found = []
            for k in range(0, len(starts), 10_000):
                parts = [raw[a:b].decode() for a, b in zip(starts[k:k + 10_000].tolist(), ends[k:k + 10_000].tolist())]
                found += [x.ids for x in library.encode_batch_fast(parts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum())), sizes

        cache = UnitCache(ids_of)
        pack = _compressor(*shared) if shared else bytes
        dtype = f"<u{shared[1]}" if shared else "<u4"
        for batch in batches:
            for block in arrays.blocks(batch.column("text")):
                ids, bounds = cache(block, *independent_parts(block, added))
                closed = np.insert(ids, bounds[1:], end_id).astype(dtype)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.first, len(block)),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "frame": pa.array([pack(closed[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})
    return encode


def _compressor(dictionary: bytes, width: int):
    import zstandard
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=1, dict_data=shared).compress


def _train(samples: list[bytes]) -> bytes:
    """A dictionary for id arrays; for too few samples to train on, the samples themselves."""
    import zstandard
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        content = b"".join(samples)[:DICTIONARY_BYTES]
        return content if len(content) >= 8 else b""


def _pack(dictionary_hash: str):
    """Gather sorted frames in blocks and number them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("frame")).to_numpy()
            first = 0
            while first < len(batch):
                size = np.cumsum(sizes[first:first + BLOCK_DOCUMENTS], dtype=np.int64)
                rows = batch.slice(first, max(1, int(np.searchsorted(size, BLOCK_BYTES, side="right"))))
                ids = rows.column("doc_id")
                known = ids.drop_null()
                counts = rows.column("n_tokens").to_numpy().astype("<i8")
                yield pa.record_batch([pa.array([x], t) for x, t in (
                    (part, pa.int32()), (number, pa.int32()),
                    (known[0].as_py() if len(known) else None, pa.int64()),
                    (known[-1].as_py() if len(known) else None, pa.int64()),
                    (before, pa.int64()), (int(counts.sum()), pa.int64()), (dictionary_hash, pa.string()),
                    (ids.fill_null(_NO_ID).to_numpy().astype("<i8").tobytes(), pa.binary()),
                    (counts.tobytes(), pa.binary()), (size[:len(rows)].astype("<i8").tobytes(), pa.binary()),
                    (b"".join(rows.column("frame").to_pylist()), pa.binary()))],
                    [f.split()[0] for f in _BLOCKS.split(", ")])
                number, before, first = number + 1, before + int(counts.sum()), first + len(rows)
    return pack


_NO_ID = -1 << 63  # written for a document without an id


def _unpack(dictionaries: dict[str, tuple[bytes, int]], wanted: np.ndarray | None):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        readers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None).decompress
                   for k, (d, _) in dictionaries.items()}
        for batch in batches:
            for row in range(len(batch)):
                start, before, key, ids, counts, ends, data = (c[row].as_py() for c in batch.columns)
                ids, counts, ends = (np.frombuffer(x, "<i8") for x in (ids, counts, ends))
                starts = start + before + np.cumsum(counts) - counts
                keep = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
                begins = np.concatenate([[0], ends[:-1]])
                dtype = f"<u{dictionaries[key][1]}"
                yield pa.record_batch({
                    "doc_id": pa.array(ids[keep], mask=ids[keep] == _NO_ID), "start": pa.array(starts[keep]),
                    "n_tokens": pa.array(counts[keep]),
                    "ids": pa.array([np.frombuffer(readers[key](data[begins[i]:ends[i]]), dtype).astype("<u4").tobytes()
                                     for i in keep], pa.binary())})
    return unpack
