"""Cuckoo filters over 64-bit keys, worked on with many keys at once."""

from __future__ import annotations

import numpy as np

from tickflow.llm.words import mix

SLOTS = 4
#: A table is given so much room that its keys fill this share of it.
LOAD = 0.8
_ROUNDS = 300


class CuckooFilter:
    """A set of keys as 16-bit fingerprints, which members can also leave.

    A key can be taken for a member that is none, about once in 8,000 times, but a member is
    always found. Each fingerprint lies in one of two rows, and either row follows
    from the other and the fingerprint. What does not fit goes to a further table of the same size.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables

    @classmethod
    def sized(cls, keys: int) -> "CuckooFilter":
        rows = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / SLOTS / LOAD))))
        return cls([np.zeros((rows, SLOTS), dtype=np.uint16)])

    @classmethod
    def loads(cls, data: bytes, rows: int) -> "CuckooFilter":
        return cls(list(np.frombuffer(data, dtype=np.uint16).reshape(-1, rows, SLOTS).copy()))

    def dumps(self) -> tuple[bytes, int]:
        return np.concatenate(self.tables).tobytes(), len(self.tables[0])

    def _other(self, row: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return row ^ (mix(print_.astype(np.uint64)) & np.uint64(len(self.tables[0]) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, row, other row) of each key."""
        mixed = mix(keys.astype(np.uint64))
        print_ = np.maximum(mixed & np.uint64(0xFFFF), 1).astype(np.uint16)
        row = (mixed >> np.uint64(16) & np.uint64(len(self.tables[0]) - 1)).astype(np.int64)
        return print_, row, self._other(row, print_)

    def has(self, keys: np.ndarray) -> np.ndarray:
        print_, row, other = self._places(keys)
        found = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            found |= (table[row] == print_[:, None]).any(axis=1) | (table[other] == print_[:, None]).any(axis=1)
        return found

    def _take(self, table: np.ndarray, row: np.ndarray, wanted: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Write ``value`` over one slot that holds ``wanted`` in each row; says for which it was done. Of several for one slot the first has it."""
        fits = table[row] == wanted[:, None]
        slot = row * SLOTS + fits.argmax(axis=1)
        able = np.flatnonzero(fits.any(axis=1))
        able = able[np.unique(slot[able], return_index=True)[1]]
        table.reshape(-1)[slot[able]] = value[able]
        done = np.zeros(len(row), dtype=bool)
        done[able] = True
        return done

    def add(self, keys: np.ndarray) -> None:
        """Add keys, each of which must be new."""
        print_, row, _ = self._places(keys)
        random = np.random.default_rng(len(keys))
        at = 0
        while len(print_):
            if at == len(self.tables):
                self.tables.append(np.zeros_like(self.tables[0]))
            table = self.tables[at]
            for _ in range(_ROUNDS):
                for _ in range(2 * SLOTS):  # several keys can want one row
                    left = ~self._take(table, row, np.zeros_like(print_), print_)
                    print_, row = print_[left], row[left]
                    row = self._other(row, print_)
                if not len(print_):
                    break
                # Both rows are full: change places with a fingerprint there, which then tries its other row.
                slot = row * SLOTS + random.integers(0, SLOTS, len(row))
                _, one = np.unique(slot, return_index=True)
                out = table.reshape(-1)[slot[one]]
                table.reshape(-1)[slot[one]] = print_[one]
                print_[one] = out
                row[one] = self._other(row[one], out)
            at += 1

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys, each of which must be a member."""
        print_, row, other = self._places(keys)
        nothing = np.zeros_like(print_)
        for _ in range(SLOTS):  # keys can share a fingerprint and a row
            for table in self.tables:
                for _ in range(2):
                    left = ~self._take(table, row, print_, nothing)
                    print_, row, other, nothing = print_[left], other[left], row[left], nothing[left]
                    if not len(print_):
                        return
