"""I-Match fingerprints of documents, as DataFrame expressions.

A fingerprint looks only at terms of middling document frequency: very common
terms say nothing about a document and very rare ones are often noise.  The
sorted distinct terms that are left are hashed several times, each time with a
random part of the lexicon, so that documents with small differences still
share some of the hashes.  Parts of different sizes suit short and long texts.

Document frequencies are counted over all documents, for hashed terms.  So the
lexicon has a fixed size, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import stored

BUCKETS = 1 << 20                  # hashed terms; one byte of the lexicon each
LEAST_SHARE, MOST_SHARE = 0.002, 0.1  # of documents that hold a term of the lexicon
# Random parts of the lexicon: the terms whose hash one of these primes divides.  That makes the parts independent.
PARTS = [29, 31, 37, 41, 43, 47, 53, 59, 61, 67, 71, 73, 79, 83, 89, 97, 101, 103, 107, 109, 113, 127, 131, 137,
         139, 149, 151, 157, 167, 179, 191, 199, 211, 223, 239, 251, 269, 283, 307, 317, 347, 367, 383, 409, 433,
         463, 491, 521]
RANGE = 2000                       # width of the ranges of doc_id that are put in order at a time


def terms(text: Column) -> Column:
    """Distinct words of a text in lower case, as sorted 64-bit hashes."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def learn_lexicon(documents: DataFrame) -> bytes:
    """Which hashed terms lie in the band: a byte, 1 or 0, for each of ``BUCKETS``."""
    bucket = F.pmod(F.col("term"), F.lit(BUCKETS))
    counts = documents.select(F.explode(terms(F.col("text"))).alias("term")).groupBy(bucket.alias("bucket")).count()
    total = documents.count()
    words = (counts.where(F.col("count").between(LEAST_SHARE * total, MOST_SHARE * total))
             .groupBy(F.expr("bucket DIV 32").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(bucket % 32 AS INT)))").alias("bits")).collect())
    lexicon = bytearray(BUCKETS)
    for word, bits in words:
        for k in range(32):
            lexicon[32 * word + k] = bits >> k & 1
    return bytes(lexicon)


def add_fingerprint(df: DataFrame, text: str, name: str, lexicon: bytes) -> DataFrame:
    """Add column ``name``: hashes of the terms of column ``text`` in each part of the lexicon, and of all terms.

    An element is null if the text has no term of that part.  The last element
    of a text without any word is the hash of the text itself.  A null text
    counts as empty.
    """
    band = F.lit(bytearray(lexicon))
    text_or_empty = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("_terms", terms(text_or_empty)).withColumn("_kept", F.filter("_terms", lambda t: F.substring(
        band, F.pmod(t, F.lit(BUCKETS)).cast("int") + 1, F.lit(1)) == F.lit(bytearray([1]))))
    of_none = F.xxhash64(F.array().cast("array<bigint>"))
    parts = [F.nullif(F.xxhash64(F.filter("_kept", _in_part(part))), of_none) for part in PARTS]
    parts.append(F.when(F.size("_terms") > 0, F.xxhash64("_terms")).otherwise(F.xxhash64(text_or_empty)))
    return df.withColumn(name, F.array(*parts)).drop("_terms", "_kept")


def _in_part(prime: int) -> Callable[[Column], Column]:
    return lambda term: term % prime == 0


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text: its elements in hexadecimal, joined by hyphens; a null one is empty."""
    return F.array_join(F.transform(fingerprint, F.hex), "-", "")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal elements of two fingerprints, leaving out those that both lack."""
    same = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x == y, F.lit(False))))
    return F.size(F.filter(same, lambda s: s)) / F.size(F.filter(same, lambda s: s.isNotNull()))


def in_ranges(documents: DataFrame) -> DataFrame:
    """Deal the rows of ``documents`` (``doc_id``, ``text``) into ranges, so that every row has its successor in its range.

    The order is by falling ``doc_id``, rows without one last, and by ``tie``, a hash of the text, among equals.
    Each range (``range``, ``part``) also gets a copy, marked ``extra``, of the first row of the next range; the
    last range gets that of the first.  Rows without ``doc_id`` are dealt by their ``tie``.
    """
    documents = documents.withColumn("tie", F.xxhash64("text"))
    rows = documents.select(
        "*", F.floor(F.col("doc_id") / RANGE).alias("range"),
        F.when(F.col("doc_id").isNull(), F.shiftright("tie", 44)).otherwise(F.lit(0)).alias("part"), F.lit(False).alias("extra"))
    heads = rows.groupBy("range", "part").agg(F.max(F.struct("doc_id", "tie")).alias("head"))
    # Sparse ids make very many ranges, so their order is found in sorted slices: one for each partition.
    heads = stored(heads.orderBy(F.desc_nulls_last("range"), F.desc("part")).withColumn("slice", F.spark_partition_id()), "heads")
    by_slice = Window.orderBy("slice")
    slices = heads.groupBy("slice").agg(F.max("head").alias("first")).select(
        "slice", F.coalesce(F.lead("first").over(by_slice), F.first("first").over(by_slice)).alias("following"))
    within = Window.partitionBy("slice").orderBy(F.desc_nulls_last("range"), F.desc("part"))
    following = stored(heads.join(slices, "slice").select(
        "range", "part", F.coalesce(F.lead("head").over(within), "following").alias("head")), "heads")
    copies = documents.join(following, documents["doc_id"].eqNullSafe(following["head.doc_id"])
                            & (documents["tie"] == following["head.tie"]))
    return rows.union(copies.select(documents["*"], "range", "part", F.lit(True).alias("extra")))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row that follows, to rows from ``in_ranges``; the first follows the last."""
    order = Window.partitionBy("range", "part").orderBy("extra", F.desc_nulls_last("doc_id"), F.desc("tie"))
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT extra").drop(
        "range", "part", "extra", "tie")


def compare_fingerprints(documents: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited copy of a document from another document.

    The edited copy of a row of ``documents`` (``doc_id``, ``text``) has the second half of its
    characters replaced by the beginning of the document with the next lower
    ``doc_id`` (of the first for the last; rows without ``doc_id`` come last).  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness
    of the fingerprint to those of the copy and of the next document.  Null
    texts count as empty; repeated rows are compared each; other columns are
    ignored.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = learn_lexicon(documents)
    rows = with_next(add_fingerprint(in_ranges(documents), "text", "parts", lexicon), ["text", "parts"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), size - half),
                                              F.substring(F.col("next.text"), F.lit(1), half)))
    rows = rows.select("doc_id", size.cast("bigint").alias("n_chars"), "edited", "parts",
                       F.col("next.parts").alias("next_parts"))
    rows = add_fingerprint(rows, "edited", "edited_parts", lexicon)
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("parts")).alias("fingerprint"), printed(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("parts"), F.col("next_parts")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the table ``documents``, compared with edited copies and with the next documents."""
    return compare_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
