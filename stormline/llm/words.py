"""Word hashes of whole Arrow text columns, computed in numpy without Python strings.

A word is a run of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). Its 64-bit hash scrambles each byte together with its place
in the word and adds the results up, so one pass over the column's own buffer hashes
every word of every text. Null texts
have no words. Texts are taken whole; callers bound memory by cutting batches
between rows with :func:`text_chunks`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
CHUNK_BYTES = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_JOIN = np.uint64(0xD6E8FEB86659FD93)


class Alphabet:
    """Which bytes part words, and a number for each other byte."""

    def __init__(self, breaks: np.ndarray, fold_case: bool = False):
        self.parts = np.isin(np.arange(256), breaks)
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold_case:
            self.values[ord("A"):ord("Z") + 1] = self.values[ord("a"):ord("z") + 1]
        self.values[self.parts] = 0


WORDS = Alphabet(WHITE)
FOLDED_WORDS = Alphabet(WHITE, fold_case=True)  # A-Z count as a-z; other letters keep their case
_ASCII_MARKS = np.array([b for b in range(0x80) if not chr(b).isalnum()])
BARE_WORDS = Alphabet(_ASCII_MARKS, fold_case=True)  # also without ASCII punctuation
_LINES = Alphabet(np.array([0x0A]))
_ALL = Alphabet(np.zeros(0, np.int64))
IS_WHITE = WORDS.parts


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _JOIN
    values = (values ^ (values >> np.uint64(32))) * _JOIN
    return values ^ (values >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's offset in them (rows + 1 values)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(batches, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds about ``limit`` bytes of text."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


def _segment_hashes(data, starts, alphabet: Alphabet) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    scrambled = mix(alphabet.values[data] + place.astype(np.uint64) * _STEP)
    scrambled[alphabet.parts[data]] = 0
    return mix(np.add.reduceat(scrambled, starts))


def word_hashes(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet = WORDS):
    """Hashes of all words in order, and the index of each text's first word (texts + 1 values)."""
    black = ~alphabet.parts[data]
    begins = black.copy()
    begins[1:] &= ~black[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = black[edges]
    starts = np.flatnonzero(begins)
    return _segment_hashes(data, starts, alphabet), np.searchsorted(starts, offsets)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts as Arrow binaries, and the index of each text's first word (texts + 1 values)."""
    black = ~IS_WHITE[data]
    begins = black.copy()
    begins[1:] &= ~black[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = black[edges]
    starts = np.flatnonzero(begins)
    bounds = np.append(np.cumsum(black)[starts] - 1, black.sum()).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(bounds), pa.py_buffer(data[black])])
    return words, np.searchsorted(starts, offsets)


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs that begin at ``starts`` and together cover ``data``."""
    return _segment_hashes(data, starts, _ALL)


def line_hashes(data: np.ndarray, offsets: np.ndarray):
    """Hashes of all lines that hold a word, and the index of each text's first such line."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    begins = np.zeros(len(data), bool)
    begins[1:] = data[:-1] == 0x0A
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    filled = np.logical_or.reduceat(~IS_WHITE[data], starts)
    return _segment_hashes(data, starts, _LINES)[filled], np.searchsorted(starts[filled], offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each position; the last positions have none."""
    count = max(0, len(hashes) - size + 1)
    joined = np.zeros(count, np.uint64)
    for shift in range(size):
        joined = joined * _JOIN + hashes[shift:shift + count]
    return mix(joined)


def text_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-position values within each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
