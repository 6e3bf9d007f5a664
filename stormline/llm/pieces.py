"""Token ids of whole texts from the tokenizers library, encoding each distinct piece once.

Byte-level BPE never joins text across the start of a run of white space, so a
text can be cut there without changing its tokens. Pieces repeat within and
between texts; each distinct one goes through the library once per worker and
its ids are looked up afterwards. Long texts therefore need no long encodings.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stormline.llm.words import IS_WHITE, piece_hashes, text_buffer, text_sums

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED = 3_000_000  # pieces a worker keeps before it starts afresh; bounds its memory

# A word of Latin letters, perhaps after one space, and closing marks: two pre-tokens at most.
_PLAIN = re.compile("( ?[A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u017f]+)([.,;:!?]*)")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut UTF-8 texts: at their first byte and before white space that follows other text.

    A character that may be white space beyond ASCII is never followed by a cut.
    """
    space = IS_WHITE[data]
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last, second, third = data[cuts - 1], data[np.maximum(cuts - 2, 0)], data[np.maximum(cuts - 3, 0)]
    wide = (last >= 0x80) & ((second == 0xC2) | (second < 0xC0) & (third >= 0xE1) & (third <= 0xE3))
    begins = np.zeros(len(data), bool)
    begins[cuts[~wide]] = True
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts with one byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        added = [x["content"] for x in spec["added_tokens"]]
        if split.get("type") != "ByteLevel" or not split.get("use_regex", True) \
                or split.get("add_prefix_space") or spec["normalizer"] \
                or any(re.search(r"\s", x) for x in added):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._id_type = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # of known pieces, ascending
        self._spans = np.zeros((0, 2), np.int64)  # where each one's ids begin, and how many
        self._ids = np.zeros(0, self._id_type)
        self._marks: dict[str, list[int]] = {}

    def _encode_piece(self, piece: str) -> list[int]:
        plain = _PLAIN.fullmatch(piece)
        if not plain:
            return self._tokenizer.encode(piece, add_special_tokens=False).ids
        word, marks = plain.groups()
        letters = word.encode().decode("latin-1").translate(self._letters)
        ids = [token.id for token in self._model.tokenize(letters)]
        if marks:
            if marks not in self._marks:
                self._marks[marks] = [token.id for token in self._model.tokenize(marks)]
            ids += self._marks[marks]
        return ids

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = list(map(self._encode_piece, pieces))
        sizes = np.array([len(ids) for ids in encoded], np.int64)
        spans = np.stack([len(self._ids) + np.cumsum(sizes) - sizes, sizes], axis=1)
        flat = np.fromiter(chain.from_iterable(encoded), self._id_type, sizes.sum())
        self._ids = np.concatenate([self._ids, flat])
        places = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._spans = np.insert(self._spans, places, spans, axis=0)

    def _look_up(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Span of known ids for each piece of all texts; number of pieces before each text."""
        if len(self._hashes) > REMEMBERED:
            self._forget()
        data, offsets = text_buffer(column)
        starts = piece_starts(data, offsets)
        distinct, sample, which = np.unique(piece_hashes(data, starts), return_index=True,
                                            return_inverse=True)
        places = np.searchsorted(self._hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = places < len(self._hashes)
        known[inside] = self._hashes[places[inside]] == distinct[inside]
        if not known.all():
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._learn(distinct[~known], [raw[starts[i]:ends[i]].decode() for i in sample[~known]])
            places = np.searchsorted(self._hashes, distinct)
        return self._spans[places][which], np.searchsorted(starts, offsets)

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a null text has none."""
        spans, first = self._look_up(column)
        return text_sums(spans[:, 1], first)

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and each text's first position in them."""
        spans, first = self._look_up(column)
        total = np.concatenate([[0], np.cumsum(spans[:, 1])])
        places = np.repeat(spans[:, 0] - total[:-1], spans[:, 1]) + np.arange(total[-1])
        return self._ids[places], total[first]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; what it has learned serves later tasks too."""
    return PieceEncoder(path)
