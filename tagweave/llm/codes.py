"""Token ids of pieces of text that recur: each distinct piece is encoded once in a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tagweave.llm.textbatch import gather


class PieceCodes:
    """Remembers the ids of distinct pieces by their hash.

    ``encode`` takes the distinct new pieces (bytes) and returns their ids, one after
    another, and how many each has.  The memory is bounded: when it holds more than
    ``limit`` ids it starts anew, and pieces seen later are encoded again.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 8_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.start = self.size = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and the number of ids of each piece."""
        if not len(hashes):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.pool) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw, where = data.tobytes(), first[new]
            ids, sizes = self.encode([raw[a:b] for a, b in zip(starts[where].tolist(),
                                                               ends[where].tolist())])
            at = at[new]
            self.start = np.insert(self.start, at, len(self.pool) + np.cumsum(sizes) - sizes)
            self.size = np.insert(self.size, at, sizes)
            self.keys = np.insert(self.keys, at, keys[new])
            self.pool = np.concatenate((self.pool, ids.astype(np.uint32)))
        at = np.searchsorted(self.keys, keys)[back]
        return self.pool[gather(self.start[at], self.size[at])], self.size[at]
