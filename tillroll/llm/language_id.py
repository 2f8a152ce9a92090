"""Language identification by compression.

A text compresses best with the help of text in its own language.  Each
language has a Zstandard dictionary of raw sample text; the language whose
dictionary makes a text smallest wins, and the result is rejected when the
runner-up comes so close that chance explains it.  Only letters count: case, digits and signs say little
about a language and would hide the matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.storage import frugal

SAMPLE_DOCUMENTS = 256  # a language's dictionary comes from at most so many documents
PIECE_BYTES = 2048      # longer texts are compressed in pieces, so that the dictionary counts throughout
LEVEL = 3
BYTES_PER_E = 2.0       # so many bytes more make a language less likely by a factor of e
CHANCE = 0.4            # times the root of a text's compressed size: bytes that one dictionary saves by chance matches
UNDETERMINED = "und"


def learn_languages(documents: DataFrame) -> dict[str, bytes]:
    """Raw sample text for every non-null ``lang`` of ``documents`` (``doc_id``, ``text``, ``lang``).

    The sample is the documents whose hashed ``doc_id`` is smallest in each of
    ``SAMPLE_DOCUMENTS`` hash buckets; rows without ``doc_id`` or text are not used.
    """
    hashed = F.xxhash64("doc_id")
    chosen = (documents.where("lang IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("lang", F.pmod(hashed, F.lit(SAMPLE_DOCUMENTS)).alias("bucket"))
              .agg(F.min_by("doc_id", F.xxhash64(hashed)).alias("doc_id")).select("lang", "doc_id"))
    rows = (documents.join(F.broadcast(chosen), ["lang", "doc_id"]).where("text IS NOT NULL")
            .select("lang", "doc_id", "text").distinct().collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: b" ".join(x.encode() for x in _letters(pa.array(texts)).to_pylist())
            for lang, texts in sorted(samples.items(), key=lambda x: -len(x[1]))}


def _letters(texts: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.replace_substring_regex(pc.fill_null(pc.utf8_lower(texts), ""), r"[^\pL\pM]+", " "), " ")


def identify_language(documents: DataFrame, languages: dict[str, bytes], min_margin: float = 0.001) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``documents``; other columns stay.

    ``score`` (0 to 1) is the winner's likelihood among the languages.
    ``rejected`` says that the winner saves no more bytes than chance matches may
    (``CHANCE``; a tie is always rejected), that it saves fewer than ``min_margin``
    bytes for every byte of text, less the one byte to which sizes are rounded, or
    that no language could be told: a null text, one without a letter, or no
    languages give ``und`` with score 0.  Between equal sizes the first language
    wins.
    Columns of these names in ``documents`` are replaced.
    """
    names = list(languages)
    added = ["lang_pred", "score", "rejected"]
    columns = [c for c in documents.columns if c not in added]
    schema = documents.select(columns).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        encoders = []
        for name in names:
            shared = zstandard.ZstdCompressionDict(languages[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False).compress)
        for batch in batches:
            found, score, rejected = [], np.zeros(len(batch)), np.ones(len(batch), bool)
            for block in arrays.blocks(_letters(batch.column("text"))):
                data = block.data.tobytes()
                for row, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()), block.first):
                    if a == b or not names:
                        found.append(UNDETERMINED)
                        continue
                    parts = [data[k:min(k + PIECE_BYTES, b)] for k in range(a, b, PIECE_BYTES)]
                    sizes = np.array([sum(len(encode(x)) for x in parts) for encode in encoders])
                    order = np.argsort(sizes, kind="stable")
                    found.append(names[order[0]])
                    score[row] = 1 / np.exp((sizes[order[0]] - sizes) / BYTES_PER_E).sum()
                    if len(names) > 1:
                        saved = sizes[order[1]] - sizes[order[0]]
                        rejected[row] = saved <= CHANCE * sizes[order[0]] ** 0.5 or saved + 1 < min_margin * (b - a)
                    else:
                        rejected[row] = False
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(found, pa.string()), pa.array(score),
                                   pa.array(rejected)], [*columns, *added])

    return documents.select(columns).mapInArrow(frugal(identify), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every row of ``documents``, learned from three quarters of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = learn_languages(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), languages).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
