"""SentencePiece encoding and decoding of documents as a batched Viterbi search in numpy.

Texts are cut where no piece of the vocabulary can join two characters, and
each distinct part is segmented once.  Parts of equal length advance together:
hashes of their substrings probe the sorted pieces, the best piece that ends at
a place is stored with where it begins, and the pieces are read off backwards.
See ``pieces`` for what "best" means in unigram and BPE models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from tillroll.llm import arrays
from tillroll.llm.pieces import Pieces, Segmentation, load_pieces, spaced, units
from tillroll.llm.resources import BPE_PIECES, vocabulary_file
from tillroll.llm.storage import frugal
from tillroll.llm.unit_cache import UnitCache

BLOCK_BYTES = 1 << 20       # of text encoded at a time
_LONGEST_BATCH = 1_000_000  # cells of a search's tables


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Replace or add ``ids``, the token ids of every row's ``text``; all other columns stay.

    ``model`` is a serialised SentencePiece model; the ids equal those that the
    SentencePiece library gives.  A null or empty text has no ids.
    """
    return _mapped(documents, {"ids": ArrayType(IntegerType())}, _encoder(load_pieces(model)))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace or add ``decoded``, the text that the ``ids`` of every row stand for; other columns stay.

    Null ids give a null text.  Bytes that form no character become U+FFFD.
    """
    return _mapped(encoded, {"decoded": StringType()}, _decoder(load_pieces(model)))


def encode_and_decode(documents: DataFrame, model: bytes) -> DataFrame:
    """Both in one step, so that a task needs one worker and one vocabulary."""
    pieces = load_pieces(model)
    encode, decode = _encoder(pieces), _decoder(pieces)
    return _mapped(documents, {"ids": ArrayType(IntegerType()), "decoded": StringType()}, lambda batches: decode(encode(batches)))


def _mapped(df: DataFrame, added: dict[str, DataType], work: Callable) -> DataFrame:
    """Apply ``work``, which puts the columns ``added`` after the others."""
    columns = [c for c in df.columns if c not in added]
    schema = StructType([df.schema[c] for c in columns] + [StructField(name, kind) for name, kind in added.items()])
    return df.select(columns).mapInArrow(frugal(work), schema)


def _encoder(pieces: Pieces) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = UnitCache(lambda data, starts, ends: segment(pieces, data, starts, ends))
        for batch in batches:
            for block in arrays.blocks(spaced(batch.column("text"), pieces), BLOCK_BYTES):
                ids, bounds = cache(block, *units(block, pieces))
                part = batch.slice(block.first, len(block))
                found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([*part.columns, found], [*part.schema.names, "ids"])
    return encode


def _decoder(pieces: Pieces) -> Callable:
    table = [b""] * (int(max(pieces.ids.max(), pieces.byte_ids.max())) + 1)
    for i, text in [*zip(pieces.ids, pieces.text), *((i, bytes([b])) for b, i in enumerate(pieces.byte_ids))]:
        table[i] = text
    lengths = np.array([len(x) for x in table])
    begins = np.cumsum(lengths) - lengths
    letters = np.frombuffer(b"".join(table), np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):  # bounds what is put together at a time
                part = batch.slice(row, 256)
                column = part.column("ids")
                ids = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                sizes = lengths[ids]
                ends = np.cumsum(sizes)
                data = letters[np.arange(int(sizes.sum())) + np.repeat(begins[ids] - ends + sizes, sizes)].tobytes()
                counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
                bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
                if pieces.prefix_space:
                    texts = [x.removeprefix(" ") for x in texts]
                decoded = pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))
                yield pa.record_batch([*part.columns, decoded], [*part.schema.names, "decoded"])
    return decode


def segment(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words data[start:end], one word after another, and how many each has."""
    sizes = ends - starts
    found, order = [], []
    counts = np.zeros(len(sizes), np.int64)
    for length in np.unique(sizes):
        same = np.flatnonzero(sizes == length)
        for words in np.array_split(same, len(same) * int(length) // _LONGEST_BATCH + 1):
            search = Segmentation(pieces, data, starts[words], int(length))
            every = np.arange(len(words))
            for end in range(1, int(length) + 1):
                search.advance(end, every)
            ids, counts[words] = search.tokens()
            found.append(ids)
            order.append(words)
    order = np.concatenate(order)
    begins = np.zeros(len(sizes), np.int64)
    begins[order] = np.cumsum(counts[order]) - counts[order]
    place = np.arange(int(counts.sum())) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    return np.concatenate(found)[place], counts


def documents_as_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the table ``documents``, and whether they decode to the text they came from."""
    model = vocabulary_file(BPE_PIECES)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, model).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids",
        F.coalesce(F.col("text"), F.lit("")).eqNullSafe(F.col("decoded")).alias("round_trip"))
