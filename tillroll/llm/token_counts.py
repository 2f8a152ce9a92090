"""Token counts of documents by a search over a trie of their distinct pre-tokens.

Pre-tokens are the parts of a text that no piece of the vocabulary joins.  The
distinct ones of a block of texts go into a trie; the search for the best
segmentation then visits every node once, so words with a common beginning
share its scores, and the count at a word's last node is stored for all its
occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import arrays
from tillroll.llm.pieces import Pieces, Segmentation, load_pieces, spaced, units
from tillroll.llm.resources import BPE_PIECES, vocabulary_file

_CELLS = 4_000_000    # cells of a trie's tables
_REMEMBERED = 2_000_000  # pre-tokens whose counts a task keeps for later blocks


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """The number of SentencePiece tokens of every row of ``documents``: ``doc_id``, ``n_tokens``.

    The counts equal the numbers of ids that the SentencePiece library gives
    for ``model``.  A null or empty text has 0.  Repeated rows are counted
    each; other columns are ignored.
    """
    pieces = load_pieces(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for block in arrays.blocks(spaced(batch.column("text"), pieces)):
                starts, ends = units(block, pieces)
                words, first, word = np.unique(arrays.span_hash(block.prefix_hash(), starts, ends),
                                               return_index=True, return_inverse=True)
                place = np.searchsorted(known, words)
                new = np.append(known, np.uint64(0))[place] != words
                new |= place == len(known)
                found = trie_counts(pieces, block.data, starts[first[new]], ends[first[new]])
                counts = np.insert(counts, place[new], found)
                known = np.insert(known, place[new], words[new])
                each = counts[np.searchsorted(known, words)][word] if len(words) else counts[:0]
                total = np.concatenate([[0], np.cumsum(each)])[np.searchsorted(starts, block.bounds)]
                if len(known) > _REMEMBERED:
                    known, counts = known[:0], counts[:0]
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(block.first, len(block)),
                                       "n_tokens": pa.array(np.diff(total))})

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")


def trie_counts(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Token counts of the distinct words data[start:end]."""
    sizes = ends - starts
    out = np.zeros(len(sizes), np.int64)
    order = np.argsort(sizes, kind="stable")
    while len(order):  # words of similar length share a trie
        longest = max(16, 2 * int(sizes[order[0]]))
        last = int(np.searchsorted(sizes[order], longest, side="right"))
        last = min(last, max(1, _CELLS // longest))
        words, order = order[:last], order[last:]
        length = int(sizes[words].max())
        trie = Segmentation(pieces, data, starts[words], length)
        live = np.arange(len(words))
        for depth in range(1, length + 1):
            live = live[sizes[words[live]] >= depth]
            _, node, at = np.unique(trie.prefix[live, depth], return_index=True, return_inverse=True)
            trie.advance(depth, live[node])
            for state in (trie.last, trie.begin, trie.count, trie.score):
                state[live, depth] = state[live[node], depth][at]
        out[words] = trie.count[np.arange(len(words)), sizes[words]]
    return out


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the table ``documents``."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary_file(BPE_PIECES))
