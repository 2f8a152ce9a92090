"""Token ids of whole texts from the token ids of their distinct parts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tillroll.llm import arrays

LIMIT = 1_500_000  # parts kept in a worker; the store starts anew beyond it


class UnitCache:
    """Encodes every distinct part once and remembers it for the texts that follow.

    ``encode(data, starts, ends)`` returns the ids of the given parts one after
    another, and how many each part has.
    """

    def __init__(self, encode: Callable) -> None:
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = [np.zeros(0, np.int32)]
        self.total = 0

    def __call__(self, block: arrays.Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and where those of each of its texts begin."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(block) + 1, np.int64)
        if len(self.keys) > LIMIT:
            self._clear()
        distinct, first, unit = np.unique(arrays.span_hash(block.prefix_hash(), starts, ends),
                                          return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != distinct[inside]
        if new.any():
            ids, sizes = self.encode(block.data, starts[first[new]], ends[first[new]])
            begins = self.total + np.cumsum(sizes) - sizes
            self.keys = np.insert(self.keys, place[new], distinct[new])
            self.at = np.insert(self.at, place[new], begins)
            self.size = np.insert(self.size, place[new], sizes)
            self.ids = [np.concatenate([*self.ids, ids])]
            self.total += len(ids)
            place = np.searchsorted(self.keys, distinct)
        sizes = self.size[place][unit]
        ends_at = np.cumsum(sizes)
        source = np.arange(int(ends_at[-1])) + np.repeat(self.at[place][unit] - ends_at + sizes, sizes)
        bounds = np.concatenate([[0], ends_at])[np.searchsorted(starts, block.bounds)]
        return self.ids[0][source], bounds
