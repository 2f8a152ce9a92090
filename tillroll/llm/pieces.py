"""The pieces of a SentencePiece vocabulary as sorted arrays, and the step that extends a segmentation.

A word is segmented from left to right.  For every prefix one piece is kept,
the last one of the prefix's segmentation, together with where it begins; the
best last piece is found among the pieces that end there.  In a unigram model
it is the one with the highest sum of scores.  In a BPE model it is the only
one that byte-pair merging would leave beside the piece before it, so the
result is that of merging, without any merge being carried out.

Spaces stand for the mark that SentencePiece writes for them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import arrays

MARK = "▁"
_NORMAL, _USER, _BYTE, _UNIGRAM = 1, 4, 6, 1  # numbers in the model format
_MEMO = 1 << 20


@dataclass
class Pieces:
    """Arrays by piece, in the order in which merging makes them (single characters first)."""

    text: list[bytes]
    ids: np.ndarray          # the vocabulary's ids
    score: np.ndarray
    size: np.ndarray         # bytes
    index: arrays.HashIndex  # of the pieces' bytes, sorted ...
    piece: np.ndarray        # ... and the pieces they belong to
    halves: np.ndarray       # the two pieces whose merge makes a piece; itself for a character
    pairs: np.ndarray        # sorted pairs of pieces that together are a piece ...
    made: np.ndarray         # ... and that piece
    inside: np.ndarray       # inside[a, b]: some piece has byte b after byte a, as another character
    byte_ids: np.ndarray     # ids for the bytes of characters that no piece has
    unigram: bool
    prefix_space: bool
    _memo: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    @property
    def unknown(self) -> int:
        """The number that stands for a character without a piece."""
        return len(self.size)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        at = self.index.find(hashes)
        return np.where(at >= 0, self.piece[at], -1)

    def stand_together(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces ends with just these two pieces."""
        if self._memo is None:
            self._memo = np.full(_MEMO, -1, np.int64), np.zeros(_MEMO, bool)
        seen, verdict = self._memo
        key = left * (self.unknown + 2) + right
        slot = (key * 0x9E3779B1 >> 7) & (_MEMO - 1)
        new = np.flatnonzero(seen[slot] != key)
        out = verdict[slot]
        if len(new):
            out[new] = self._survive(left[new], right[new])
            seen[slot[new]], verdict[slot[new]] = key[new], out[new]
        return out

    def _survive(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo the latest merge on either side of the border, again and again.

        If two neighbours met at the border at some time, and their merge came
        before the next one on either side, merging would have joined them.
        """
        ok = np.ones(len(left), bool)
        live = np.flatnonzero((left < self.unknown) & (right < self.unknown))
        a, b = left[live], right[live]
        limit = np.full(len(live), 2 * self.unknown + 2)  # twice a piece's number, plus 1 if it is right of the border
        while len(live):
            at = np.minimum(np.searchsorted(self.pairs, a * self.unknown + b), len(self.pairs) - 1)
            joined = (self.pairs[at] == a * self.unknown + b) & (2 * self.made[at] < limit)
            ok[live[joined]] = False
            undo_left = a > b
            end = np.where(undo_left, self.halves[a, 1] == a, self.halves[b, 0] == b)
            limit = np.where(undo_left, 2 * a, 2 * b + 1)
            a, b = np.where(undo_left, self.halves[a, 1], a), np.where(undo_left, b, self.halves[b, 0])
            go = ~(joined | end)
            live, a, b, limit = live[go], a[go], b[go], limit[go]
        return ok


def load_pieces(model: bytes) -> Pieces:
    """Read a serialised SentencePiece model (unigram or BPE, without text normalisation)."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto()
    spec.ParseFromString(model)
    if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only models that leave the text as it is are supported")
    if sum(p.type == _BYTE for p in spec.pieces) != 256:
        raise ValueError("only models that fall back to bytes are supported")
    unigram = spec.trainer_spec.model_type == _UNIGRAM
    plain = {p.piece.replace(MARK, " "): (i, p.score) for i, p in enumerate(spec.pieces) if p.type in (_NORMAL, _USER)}
    parts = {t: ((t, "") if len(t) == 1 or unigram else _last_merge(t, plain)) for t in plain}
    order = sorted((t for t in plain if parts[t]), key=lambda t: (len(t) > 1, -plain[t][1], plain[t][0]))
    number = {t: i for i, t in enumerate(order)}
    text = [t.encode() for t in order]
    joint = sorted((number[t[:k]] * len(order) + number[t[k:]], number[t]) for t in order for k in range(1, len(t))
                   if t[:k] in number and t[k:] in number) or [(-1, 0)]
    lengths = np.array([len(t) for t in text])
    ends = np.cumsum(lengths)
    block = arrays.Block(0, np.frombuffer(b"".join(text), np.uint8), np.concatenate([[0], ends]))
    keys = arrays.span_hash(block.prefix_hash(), ends - lengths, ends)
    sort = np.argsort(keys)
    inside = np.zeros((256, 256), bool)
    for t in plain:
        for a, b in zip(t, t[1:]):
            inside[a.encode()[-1], b.encode()[0]] = True
    return Pieces(
        text=text, ids=np.array([plain[t][0] for t in order]), score=np.array([plain[t][1] for t in order]),
        size=lengths, index=arrays.HashIndex(keys[sort]), piece=sort,
        halves=np.array([(i, i) if not parts[t][1] else [number.get(x, i) for x in parts[t]]
                         for i, t in enumerate(order)]),
        pairs=np.array([k for k, _ in joint]), made=np.array([p for _, p in joint]), inside=inside,
        byte_ids=np.array([i for i, p in enumerate(spec.pieces) if p.type == _BYTE]),
        unigram=unigram, prefix_space=spec.normalizer_spec.add_dummy_prefix)


def _last_merge(text: str, plain: dict[str, tuple[int, float]]) -> tuple[str, str] | None:
    """The two parts whose merge completes ``text``, or None if merging never makes it."""
    parts = list(text)
    while len(parts) > 2:
        score, at = max(((plain[a + b][1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in plain),
                        default=(0, 1))
        if at == 1:
            return None
        parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
    return parts[0], parts[1]


def spaced(texts: pa.Array, pieces: Pieces) -> pa.Array:
    """Texts as the model segments them: marks as spaces, and a space before the first word."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
    if not pieces.prefix_space:
        return texts
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))


def units(block: arrays.Block, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the parts of the texts that no piece can join."""
    data = block.data
    cut = np.ones(len(data), bool)
    cut[1:] = ~pieces.inside[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
    cut[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts


class Segmentation:
    """Segmentations of all prefixes of a batch of words, which advance together byte by byte.

    The words are data[start:start + length]; what follows a shorter one does
    not matter as long as the caller stops at its end.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.pieces, self.length = pieces, length
        places = np.minimum(starts[:, None] + np.arange(length + 1), len(data))
        self.text = text = np.append(data, np.uint8(0))[places]
        self.whole = (text & 0xC0) != 0x80  # whole[i, k]: no character of word i spans its first k bytes' end
        self.prefix = arrays.prefix_hashes(text[:, :length])
        shape = (len(starts), length + 1)
        self.last = np.full(shape, -1)      # last piece of each prefix; -1 within a character
        self.begin = np.zeros(shape, int)   # where that piece begins
        self.count = np.zeros(shape, int)   # tokens so far
        self.score = np.zeros(shape)
        self.last[:, 0] = pieces.unknown + 1

    def advance(self, end: int, rows: np.ndarray) -> None:
        """Choose the last piece of the first ``end`` bytes of the words ``rows``."""
        p = self.pieces
        rows = rows[self.whole[rows, end]]
        last, begin, best = np.full(len(rows), p.unknown), np.full(len(rows), -1), np.full(len(rows), -np.inf)
        waiting = np.arange(len(rows))
        for start in range(max(0, end - int(p.size.max())), end):
            at = waiting[self.last[rows[waiting], start] >= 0]
            found = p.find(arrays.between(self.prefix[rows[at]], start, end))
            at, found = at[found >= 0], found[found >= 0]
            if p.unigram:
                total = self.score[rows[at], start] + p.score[found]
                fits = total > best[at]
                best[at[fits]] = total[fits]
            else:
                fits = p.stand_together(self.last[rows[at], start], found)
            last[at[fits]], begin[at[fits]] = found[fits], start
            if not p.unigram:
                waiting = waiting[begin[waiting] < 0]
        character = end - 1 - np.argmax(self.whole[rows, end - 1::-1], axis=1) if end > 1 else np.zeros(len(rows), int)
        if p.unigram:
            alone = p.find(arrays.between(self.prefix[rows], character, end)) < 0
            total = np.where(alone, self.score[rows, character] + p.score.min() - 10, -np.inf)
            bare = total > best
            best = np.maximum(best, total)
        else:
            bare = begin < 0
        last[bare], begin[bare] = p.unknown, character[bare]
        self.last[rows, end], self.begin[rows, end], self.score[rows, end] = last, begin, best
        self.count[rows, end] = self.count[rows, begin] + np.where(bare, end - begin, 1)

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """The vocabulary's ids of all words, one word after another, and how many each has."""
        counts = self.count[:, self.length]
        out = np.zeros(counts.sum(), np.int32)
        place, end = np.cumsum(counts), np.full(len(counts), self.length)
        live = np.arange(len(counts))
        while len(live):
            piece, begin = self.last[live, end], self.begin[live, end]
            known = piece < self.pieces.unknown
            place[live[known]] -= 1
            out[place[live[known]]] = self.pieces.ids[piece[known]]
            for i, b, e in zip(live[~known], begin[~known], end[~known]):  # a character without a piece, as bytes
                place[i] -= e - b
                out[place[i]:place[i] + e - b] = self.pieces.byte_ids[self.text[i, b:e]]
            live, end = live[begin > 0], begin[begin > 0]
        return out, counts
