"""Token ids of whole texts, with each different piece given to the tokenizer once.

The tokenizers in use never join characters across certain places: the end of a
run of letters, and the start of white space.  Texts are cut at those places
with vector operations, Arrow numbers the different pieces of a batch, and a
worker keeps the ids of the pieces that it has met.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from candlewick.llm.text_arrays import slices

#: Classes of a character's last byte; after and before any other character nothing is cut.
LETTER, MARK, BLANK, BREAK = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = MARK
_KINDS[65:91] = _KINDS[97:123] = LETTER
_KINDS[32], _KINDS[9:14] = BLANK, BREAK
#: Whether two neighbours of these classes always belong to different tokens.
_APART = np.zeros((5, 5), bool)
for _pair in ((LETTER, MARK), (LETTER, BLANK), (LETTER, BREAK), (MARK, LETTER), (MARK, BLANK), (MARK, BREAK), (BREAK, LETTER), (BREAK, MARK)):
    _APART[_pair] = True
_APART = _APART.ravel()
_encoders: dict[int, WordEncoder] = {}


def piece_starts(data: np.ndarray, offsets: np.ndarray, whole: list[int]) -> np.ndarray:
    """Where the pieces of UTF-8 texts start; the texts in ``whole`` stay in one piece."""
    kinds = _KINDS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF are letters, but for two signs
    accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
    kinds[accented + 1] = LETTER
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _APART[kinds[:-1] * np.uint8(5) + kinds[1:]]
    cut[accented + 1] = False
    cut[accented] = _APART[kinds[accented - 1] * np.uint8(5) + LETTER]
    breaks = np.flatnonzero(kinds == BREAK)  # the last of several blanks can be a token of its own
    cut[breaks + 1] &= (kinds[breaks - 1] == LETTER) | (kinds[breaks - 1] == MARK)
    quotes = np.flatnonzero(data == 0x27)  # "'s" and the like are one token
    cut[quotes + 1] &= kinds[np.minimum(quotes + 1, len(data) - 1)] != LETTER
    cut[quotes[np.append(data, 0)[quotes + 1] == 0xC3] + 1] = False
    for i in whole:
        cut[offsets[i] : offsets[i + 1]] = False
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class WordEncoder:
    """``encode`` gives the ids that the tokenizers library gives for each text, names of special tokens included.

    ``definition`` is the text of a tokenizer's JSON file.  About ``most`` pieces are kept between calls.
    """

    def __init__(self, definition: str, most: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.names = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """This process's encoder for a definition."""
        key = hash(definition)
        if key not in _encoders:
            _encoders[key] = cls(definition)
        return _encoders[key]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit integers; a null text has none."""
        for _, data, offsets in slices(texts, 1 << 22):
            ids, ends = self._encoded(data, offsets)
            yield from (ids[a:b] for a, b in zip([0, *ends[:-1]], ends))

    def _encoded(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
        if not len(data):
            return np.zeros(0, "<u4"), [0] * (len(offsets) - 1)
        starts = piece_starts(data, offsets, self._with_names(data, offsets))
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        ids = self._ids_of(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) >> 2
        pool, which = np.frombuffer(b"".join(ids), "<u4"), pieces.indices.to_numpy()
        first, n = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.append(0, np.cumsum(n))
        places = np.repeat(first - ends[:-1], n) + np.arange(ends[-1])
        return pool[places], ends[np.searchsorted(starts, offsets[1:])].tolist()

    def _with_names(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """The texts that hold the name of a special token."""
        whole, found = data.tobytes(), set()
        for name in self.names:
            at = whole.find(name)
            while at >= 0:
                found.add(int(np.searchsorted(offsets, at, "right")) - 1)
                at = whole.find(name, at + 1)
        return sorted(found)

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        known = self.known
        new = [piece for piece in pieces if piece not in known]
        for i in range(0, len(new), 10_000):  # the library's own results are large
            some = new[i : i + 10_000]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast([piece.decode() for piece in some], add_special_tokens=False)):
                known[piece] = np.array(found.ids, "<u4").tobytes()
        found = [known[piece] for piece in pieces]
        if len(known) > self.most:  # frequent pieces came early
            for piece in new:
                del known[piece]
        return found
