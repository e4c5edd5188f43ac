"""Tokenizing many texts that repeat their words.

Tokenizers never join characters across certain places, such as before a space that a letter
follows. Texts are cut there, each distinct piece is encoded once, and the ids are put
together again with array operations.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from trustframe.llm.hashing import WindowHashes

CACHE_SLOTS = 1 << 22
CACHE_IDS = 20_000_000


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file; jobs ship it to the executors, which need not see the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


PLAIN, MARK, SPACE, BREAK, WORD = 1, 2, 4, 8, 16


def _classes() -> np.ndarray:
    """Per byte: an ASCII letter or digit, an ASCII mark, a space, a line break, and whether a
    word may begin with it (no white space begins with the bytes C3 to DF)."""
    b = np.arange(256)
    plain = ((b >= 48) & (b <= 57)) | ((b >= 65) & (b <= 90)) | ((b >= 97) & (b <= 122))
    mark = (b > 32) & (b < 127) & ~plain
    word = plain | ((b >= 0xC3) & (b <= 0xDF))
    return (PLAIN * plain + MARK * mark + SPACE * (b == 32) + BREAK * (b == 10) + WORD * word).astype(np.uint8)


CLASSES = _classes()


def cut_places(data: np.ndarray) -> np.ndarray:
    """True where a piece may begin: before a space or a single line break that a word follows,
    after such a line break, and between an ASCII letter or digit and an ASCII mark."""
    kind = CLASSES[data]
    cut = np.zeros(len(data), bool)
    here, after = kind[:-1], kind[1:]
    cut[:-1] = (here & SPACE) & (after >> 2) != 0  # WORD >> 2 is SPACE
    cut[1:] |= (here & PLAIN) & (after >> 1) != 0  # MARK >> 1 is PLAIN
    lone = np.flatnonzero(kind[1:-1] == BREAK) + 1
    lone = lone[(kind[lone - 1] & (PLAIN | MARK) != 0) & (kind[lone + 1] & WORD != 0)]
    cut[lone] = cut[lone + 1] = True
    return cut


def _ranges(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begins[0], begins[0] + 1, ... (counts[0] of them), begins[1], ..."""
    before = np.cumsum(counts) - counts
    return np.repeat(begins - before, counts) + np.arange(int(counts.sum()))


class Encoder:
    """Encodes texts with a vocabulary, remembering the pieces it has seen.

    Special-token strings inside a text are ordinary text. A piece is remembered in one of two
    slots that its hash names; a piece that finds both taken replaces one. When the ids of all
    pieces grow past ``CACHE_IDS``, everything is forgotten. Both cost time, never a result.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(CACHE_SLOTS, np.uint64)
        self.begins = np.zeros(CACHE_SLOTS, np.int32)
        self.counts = np.zeros(CACHE_SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def learn(self, keys: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces; return where the ids of each begin, and how many there are."""
        found = []
        for i in range(0, len(pieces), 20_000):
            found += [x.ids for x in self.tokenizer.encode_batch_fast(pieces[i : i + 20_000], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        begins = self.used + np.cumsum(counts) - counts
        stop = self.used + int(counts.sum())
        if stop > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), stop), np.uint32)])
        self.ids[self.used : stop] = np.fromiter(chain.from_iterable(found), np.uint32, stop - self.used)
        self.used = stop
        one, two = self.slots(keys)
        slot = np.where(self.keys[one] == 0, one, two)
        self.keys[slot] = keys
        kept = self.keys[slot] == keys  # of two new pieces with one slot, the last
        self.begins[slot[kept]], self.counts[slot[kept]] = begins[kept], counts[kept]
        return begins, counts

    @staticmethod
    def slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(CACHE_SLOTS - 1)
        return (keys & mask).astype(np.int64), (keys >> np.uint64(40) & mask).astype(np.int64)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, ``end_id`` after each text, and how many each text has."""
        if self.used > CACHE_IDS:
            self.forget()
        raw = [text.encode("utf-8", "replace") for text in texts]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        joined = b"\0".join([*raw, b""])
        data = np.frombuffer(joined, np.uint8)
        ends_at = np.cumsum(sizes + 1) - 1  # where each text's separator lies
        cut = cut_places(data) if len(data) > 2 else np.zeros(len(data), bool)
        cut[ends_at] = cut[0] = True
        cut[ends_at[:-1] + 1] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(data))
        keys = WindowHashes(data).of(starts, stops)
        one, two = self.slots(keys)
        slot = np.where(self.keys[one] == keys, one, two)
        counts, begins = self.counts[slot], self.begins[slot]
        unknown = np.flatnonzero(self.keys[slot] != keys)
        if len(unknown):
            new, first, piece = np.unique(keys[unknown], return_index=True, return_inverse=True)
            spans = zip(starts[unknown[first]].tolist(), stops[unknown[first]].tolist(), strict=True)
            new_begins, new_counts = self.learn(new, [joined[a:b].decode() for a, b in spans])
            counts[unknown], begins[unknown] = new_counts[piece], new_begins[piece]
        separator = np.searchsorted(starts, ends_at)
        counts[separator] = 1
        ids = self.ids[_ranges(begins, counts)]
        upto = np.cumsum(counts)[separator]
        ids[upto - 1] = end_id
        return ids, np.diff(upto, prepend=0)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    return Encoder(vocabulary)
