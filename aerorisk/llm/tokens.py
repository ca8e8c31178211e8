"""Token ids of whole texts, from a public tokenizer's vocabulary file.

The tokenizer never joins characters across white space, nor Western European
letters, digits and ASCII marks with one another. A text's ids are therefore the ids of such
chunks, one after another. Chunks repeat far more often than texts: each
Python worker encodes a chunk once, keeps its ids under the chunk's hash, and
gathers the ids of many texts at once.
"""

from __future__ import annotations

import string

import numpy as np
from tokenizers import Tokenizer

from aerorisk.llm.words import alphabet, split_words

CHUNKS = alphabet()
CASELESS_CHUNKS = alphabet(fold_case=True)
MOST_CACHED = 500_000  # chunks; some 30 MB a worker
SLOT_BITS = 21
ENCODED_AT_ONCE = 4096  # chunks whose encodings are held until their ids are read

LETTER, DIGIT, MARK = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[list(string.digits.encode())] = DIGIT
KINDS[[c for c in string.punctuation.encode() if c not in b"<|>"]] = MARK  # these three may belong to <|special tokens|>


def kind_changes(data: np.ndarray) -> np.ndarray:
    """The places where a letter, digit or mark meets one of another kind, and those between digits.

    An apostrophe stays with what follows, as in ``'ll``. Characters without a
    kind stay with their neighbours.
    """
    kinds = KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF: letters but for the signs of multiplication and division
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = LETTER
    before, after = kinds[:-1], kinds[1:]
    apart = ((before != after) | (before == DIGIT)) & (before > 0) & (after > 0) & (data[:-1] != ord("'"))
    return np.flatnonzero(apart) + 1


class ChunkTokenizer:
    """Encodes UTF-8 texts with a ``tokenizers`` JSON definition that folds case and drops white space.

    ``_slots`` names the chunk last learned for each value of a hash's upper
    bits. A chunk that lost its slot to another is simply learned again.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._start = self._length = np.zeros(1, np.int64)  # chunk i has _ids[_start[i] : _start[i] + _length[i]]
        self._ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's bounds in these."""
        if len(self._hashes) > MOST_CACHED:
            self._forget()
        letters = CHUNKS if b"<|" in data.tobytes() else CASELESS_CHUNKS  # special tokens are not folded
        words = split_words(data, np.union1d(bounds, kind_changes(data)), letters)
        chunk = self._slots[_slot(words.hashes)]
        unknown = np.flatnonzero(self._hashes[chunk] != words.hashes)
        if len(unknown):
            new, first, number = np.unique(words.hashes[unknown], return_index=True, return_inverse=True)
            places = zip(words.start[unknown[first]], words.end[unknown[first]], strict=True)
            chunk[unknown] = self._learn(new, [data[a:b].tobytes() for a, b in places])[number]

        length = self._length[chunk]
        ends = np.r_[0, np.cumsum(length)]
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._start[chunk] - ends[:-1], length)]
        return ids, ends[np.searchsorted(words.start, bounds)]

    def _learn(self, hashes: np.ndarray, chunks: list[bytes]) -> np.ndarray:
        """The numbers of the new chunks."""
        texts = [c.decode("utf-8", "replace") for c in chunks]
        found = [e.ids for at in range(0, len(texts), ENCODED_AT_ONCE) for e in self._tokenizer.encode_batch_fast(texts[at : at + ENCODED_AT_ONCE], add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        numbers = np.arange(len(found)) + len(self._hashes)
        self._slots[_slot(hashes)] = numbers
        self._hashes = np.concatenate([self._hashes, hashes])
        self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(length) - length])
        self._length = np.concatenate([self._length, length])
        self._ids = np.concatenate([self._ids, np.fromiter((i for ids in found for i in ids), np.uint32, length.sum())])
        return numbers


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SLOT_BITS)


_tokenizers: dict[int, ChunkTokenizer] = {}


def chunk_tokenizer(definition: str) -> ChunkTokenizer:
    """One per worker process and definition, so that its cache outlives a task."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = ChunkTokenizer(definition)
    return _tokenizers[key]
