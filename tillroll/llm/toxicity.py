"""Toxic spans and document scores from a linear-chain conditional random field.

The field labels every word of a sentence as toxic or not, from the word
itself, the groups of letters in it and the labels beside it.  Forward and
backward passes give each word's marginal probability; words above one half
form the offending spans, and the marginals of all words combine to the score
of the document.

Labels exist for documents only.  The words to learn from are therefore
labelled first: a word of a toxic document counts as toxic if it holds a group
of letters that occurs in far more toxic than clean documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import arrays

SAMPLE_DOCUMENTS = 1200  # labelled documents of either kind to learn from
LEAST_DOCUMENTS = 3      # with a feature, for it to get a weight
GROUPS = (4, 5, 6)       # bytes in a group; a whole word is one more feature
SURPRISE = 20.0          # log-likelihood ratio that chance reaches about once in 100,000 groups of letters
_LIMIT = 30.0            # of log odds


@dataclass
class ToxicityTagger:
    """Weights of the features and log odds between neighbouring labels."""

    features: arrays.HashIndex
    weights: np.ndarray      # by feature: log odds that a word with it is toxic
    bias: float
    transitions: np.ndarray  # [label, next label]


def word_features(block: arrays.Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words and the word that each belongs to."""
    prefix = block.prefix_hash()
    words = np.arange(len(starts))
    found, owner = [arrays.span_hash(prefix, starts, ends)], [words]
    for size in GROUPS:
        count = np.maximum(ends - starts - size + 1, 0)
        word = np.repeat(words, count)
        at = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
        found.append(arrays.span_hash(prefix, at, at + size) ^ np.uint64(size))
        owner.append(word)
    return np.concatenate(found), np.concatenate(owner)


def sentences(block: arrays.Block, starts: np.ndarray) -> np.ndarray:
    """The sentence of every word: they end at a full stop, ``!``, ``?`` or line break, and with the text."""
    ends = np.isin(block.data, np.frombuffer(b".!?\n", np.uint8))
    return np.cumsum(ends)[starts] + block.rows(starts)


def marginals(odds: np.ndarray, sentence: np.ndarray, transitions: np.ndarray,
              pairs: np.ndarray | None = None) -> np.ndarray:
    """Probability that each word is toxic, given the log odds of all words of its sentence.

    Sentences advance together, the longest first, so a step handles the words
    at one place of all sentences.  ``pairs``, if given, gets the expected numbers of
    neighbouring labels added.
    """
    if not len(odds):
        return odds
    begins = np.flatnonzero(np.concatenate([[True], sentence[1:] != sentence[:-1]]))
    lengths = np.diff(np.append(begins, len(odds)))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    own = np.exp(np.clip(odds, -_LIMIT, _LIMIT))
    t = np.exp(transitions)
    forward, backward = own.copy(), np.ones(len(own))  # odds, so that no scaling is needed
    for step in range(1, int(lengths[0])):
        at = begins[:alive[step]] + step
        before = forward[at - 1]
        forward[at] = own[at] * (t[0, 1] + before * t[1, 1]) / (t[0, 0] + before * t[1, 0])
    for step in range(int(lengths[0]) - 1, 0, -1):
        at = begins[:alive[step]] + step
        after = own[at] * backward[at]
        backward[at - 1] = (t[1, 0] + after * t[1, 1]) / (t[0, 0] + after * t[0, 1])
        if pairs is not None:
            before = forward[at - 1]
            joint = np.stack([np.full(len(at), t[0, 0]), after * t[0, 1], before * t[1, 0], before * after * t[1, 1]])
            pairs += (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
    both = forward * backward
    return both / (1 + both)


def learn_toxicity(documents: DataFrame, labels: DataFrame, steps: int = 60) -> ToxicityTagger:
    """Fit a tagger to ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks.

    It learns from the ``SAMPLE_DOCUMENTS`` labelled documents of either kind whose hashed
    ``doc_id`` is smallest.  Null labels and texts are ignored; a document with
    several labels is toxic if one says so.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic > 0").orderBy(order).limit(SAMPLE_DOCUMENTS)
              .union(known.where("toxic <= 0").orderBy(order).limit(SAMPLE_DOCUMENTS)))
    rows = (documents.join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
            .select("doc_id", F.lower("text").alias("text"), "toxic").distinct().collect())
    rows = _without_copies(sorted(rows))
    none = ToxicityTagger(arrays.HashIndex(np.zeros(0, np.uint64)), np.zeros(1), -_LIMIT, np.zeros((2, 2)))
    if not rows:
        return none
    block = next(arrays.blocks(pa.array([r["text"] for r in rows]), limit=1 << 40))
    starts, ends = arrays.words(block)
    if not len(starts):
        return none
    text, toxic = block.rows(starts), np.array([r["toxic"] > 0 for r in rows])
    _, first, word = np.unique(arrays.span_hash(block.prefix_hash(), starts, ends), return_index=True, return_inverse=True)
    hashes, owner = word_features(block, starts[first], ends[first])

    # Documents of either kind that have each feature.
    keys, feature = np.unique(hashes, return_inverse=True)
    order = np.argsort(owner, kind="stable")
    count = np.bincount(owner, minlength=len(first))
    held, distinct = np.divmod(np.unique(text * len(first) + word), len(first))  # each word once a document
    each = count[distinct]
    place = np.arange(int(each.sum())) + np.repeat((np.cumsum(count) - count)[distinct] - np.cumsum(each) + each, each)
    seen = np.unique(np.repeat(held, each) * len(keys) + feature[order][place])
    has = [np.bincount(seen[toxic[seen // len(keys)] == kind] % len(keys), minlength=len(keys)) for kind in (False, True)]
    frequent = has[0] + has[1] >= LEAST_DOCUMENTS
    index, has = arrays.HashIndex(keys[frequent]), [x[frequent] for x in has]
    feature = index.find(hashes)
    owner, feature = owner[feature >= 0], feature[feature >= 0]
    size = max(1, len(index.keys))
    odds = np.log((has[1] + 0.5) / (toxic.sum() + 1)) - np.log((has[0] + 0.5) / ((~toxic).sum() + 1))
    telling = (odds > 3.5) & (_surprise(has[1], has[0], toxic.mean()) > SURPRISE)
    marked = np.bincount(owner, telling[feature], len(first)) > 0
    target = marked[word] & toxic[text]

    # Maximum likelihood with adaptive steps; the gradient is observed less expected counts.
    sentence = sentences(block, starts)
    model = ToxicityTagger(index, np.zeros(size), -3.0, np.zeros((2, 2)))
    inside = sentence[1:] == sentence[:-1]
    observed = np.bincount(2 * target[:-1][inside] + target[1:][inside], minlength=4).reshape(2, 2)
    squares = [np.full(size, 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(steps):
        score = np.bincount(owner, model.weights[feature], len(first)) + model.bias
        pairs = np.zeros((2, 2))
        missing = target - marginals(score[word], sentence, model.transitions, pairs)
        gradient = [np.bincount(feature, np.bincount(word, missing, len(first))[owner], size) - 0.01 * model.weights,
                    missing.sum(), observed - pairs - 0.01 * model.transitions]
        for k, g in enumerate(gradient):
            squares[k] = squares[k] + g * g
        move = [0.5 * g / np.sqrt(s) for g, s in zip(gradient, squares)]
        model = ToxicityTagger(index, model.weights + move[0], float(model.bias + move[1]), model.transitions + move[2])
    return model


def _without_copies(rows: list) -> list:
    """One row of each group of copies: copied documents would make all of their words look telling."""
    keep = np.ones(len(rows), bool)
    for block in arrays.blocks(pa.array([r["text"] for r in rows]), limit=1 << 40):
        values, text, _ = arrays.shingles(block)
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        for run in range(6 if len(begins) else 0):
            _, first = np.unique(np.minimum.reduceat(arrays.mix(values, run), begins), return_index=True)
            again = np.ones(len(begins), bool)
            again[first] = False
            keep[text[begins[again]]] = False
    return [r for r, k in zip(rows, keep) if k]


def _surprise(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of these counts against toxic documents having a feature as often as others."""
    both = np.maximum(toxic + clean, 1)
    return 2 * (toxic * np.log(np.maximum(toxic, 1) / (both * share + 1e-9))
                + clean * np.log(np.maximum(clean, 1) / (both * (1 - share) + 1e-9)))


def tag_toxicity(documents: DataFrame, model: ToxicityTagger) -> DataFrame:
    """Score every row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``score``, ``spans``.

    ``spans`` lists where toxic words begin and end, in characters; neighbouring
    toxic words are separate spans.  ``score`` (0 to 1) is the probability that
    some word is toxic, by the squares of the marginals, so that thousands of
    slight doubts do not add up.  Texts that are null, empty or without words
    score 0.  Repeated rows are scored each; other columns are ignored.
    """
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.blocks(arrays.lowered(batch.column("text"))):
                starts, ends = arrays.words(block)
                _, first, word = np.unique(arrays.span_hash(block.prefix_hash(), starts, ends),
                                           return_index=True, return_inverse=True)
                feature, owner = word_features(block, starts[first], ends[first])
                feature = model.features.find(feature)
                odds = np.bincount(owner[feature >= 0], model.weights[feature[feature >= 0]], len(first)) + model.bias
                chance = marginals(odds[word], sentences(block, starts), model.transitions)
                text = block.rows(starts)
                clean = np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-9) ** 2), len(block))
                toxic = np.flatnonzero(chance >= 0.5)
                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                base = characters[block.bounds[text[toxic]]]
                spans = pa.StructArray.from_arrays([pa.array((characters[x[toxic]] - base).astype(np.int32))
                                                    for x in (starts, ends)], ["start", "end"])
                bounds = np.searchsorted(text[toxic], np.arange(len(block) + 1))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.first, len(block)), "score": pa.array(1 - np.exp(clean)),
                    "spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)})

    return documents.select("doc_id", "text").mapInArrow(
        tag, "doc_id bigint, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of ``documents``, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return tag_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
