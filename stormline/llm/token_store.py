"""Token ids of a corpus in directly addressable files.

Each id is cut into 8-bit chunks. Level 0 holds every id's low chunk, level 1 the
next chunk of the ids that have one, and so on. A continuation bitmap per level
says which ids go on, and a rank directory gives the count of set bits before
every 512th, so any id or range is read from its bytes alone; nothing before it
is decoded.

Layout of a file, little endian: ``MAGIC``; int64 counts of documents and levels
and each level's length; int64 document ids; int64 positions of the documents
(one more than documents); then per level its chunks, its bitmap (padded to whole
directory steps) and its uint32 directory.

Documents are written in ascending id order, a null id first. A null or empty text
is its end id alone. Repeated rows are stored each. A write is one shuffle of the
texts; a lost task leaves at most an unlisted file, since readers follow the
manifest, which Spark commits.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormline.llm.pieces import default_tokenizer, piece_encoder
from stormline.llm.words import text_chunks

MAGIC = b"STTOKEN1"
STEP = 512
FILE_IDS = 4_000_000
NO_ID = -(1 << 63)
MANIFEST = "path string, first_id long, n_docs long, n_ids long"


def pack(doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file."""
    levels, rest = [], ids
    while True:
        more = rest > 0xFF
        bits = np.zeros(-(-len(rest) // STEP) * STEP // 8, np.uint8)
        packed = np.packbits(more, bitorder="little")
        bits[:len(packed)] = packed
        inside = np.bitwise_count(bits.view(np.uint64)).reshape(-1, STEP // 64).sum(axis=1)
        levels.append((rest.astype(np.uint8), bits, (np.cumsum(inside) - inside).astype("<u4")))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = np.array([len(doc_ids), len(levels), *(len(level[0]) for level in levels)], "<i8")
    parts = [head, doc_ids.astype("<i8"), starts.astype("<i8"), *(x for level in levels for x in level)]
    return MAGIC + b"".join(part.tobytes() for part in parts)


class TokenFile:
    """Random access to the ids of one file; ``source`` is an open pyarrow input file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if bytes(self._read(0, len(MAGIC), np.uint8)) != MAGIC:
            raise ValueError("not a token file")
        docs, count = self._read(len(MAGIC), 2, "<i8")
        at = len(MAGIC) + 16
        lengths = self._read(at, count, "<i8")
        at += 8 * int(count)
        self.doc_ids = self._read(at, docs, "<i8")
        self.starts = self._read(at + 8 * int(docs), docs + 1, "<i8")
        at += 8 * (2 * int(docs) + 1)
        self._levels = []
        for length in map(int, lengths):
            steps = -(-length // STEP)
            self._levels.append((at, at + length, at + length + steps * STEP // 8))
            at += length + steps * STEP // 8 + 4 * steps

    def _read(self, at: int, count: int, kind) -> np.ndarray:
        self._source.seek(int(at))
        return np.frombuffer(self._source.read_buffer(int(count) * np.dtype(kind).itemsize), kind)

    def ids(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids at positions ``start`` to ``stop`` (exclusive) of the file."""
        chunks, bitmap, ranks = self._levels[level]
        values = self._read(chunks + start, stop - start, np.uint8).astype(np.uint32)
        if level + 1 == len(self._levels) or start >= stop:
            return values
        step = start // STEP
        byte = step * STEP // 8
        bits = np.unpackbits(self._read(bitmap + byte, -(-stop // 8) - byte, np.uint8), bitorder="little")
        before = int(self._read(ranks + 4 * step, 1, "<u4")[0]) + int(bits[:start - 8 * byte].sum())
        more = np.flatnonzero(bits[start - 8 * byte:stop - 8 * byte])
        if len(more):
            values[more] |= self.ids(before, before + len(more), level + 1) << np.uint32(8)
        return values

    def document(self, number: int) -> np.ndarray:
        """Ids of the file's ``number``-th document."""
        return self.ids(int(self.starts[number]), int(self.starts[number + 1]))


def open_tokens(path: str) -> TokenFile:
    """Open a token file of any store that pyarrow reaches, for random access."""
    store, place = fs.FileSystem.from_uri(path)
    return TokenFile(store.open_input_file(place))


def write_tokens(docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts, ``end_id`` after each, into files under a new ``folder``.

    ``folder`` must be in a store that every executor shares. Returns the stored
    manifest, one row per file.
    """
    path = tokenizer_file or default_tokenizer()
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text_column).cast("string").alias("text"))

    def store(doc_ids, sizes, ids):
        system, place = fs.FileSystem.from_uri(f"{folder}/ids")
        system.create_dir(place, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"
        doc_ids = np.concatenate(doc_ids)
        starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        with system.open_output_stream(f"{place}/{name}") as file:
            file.write(pack(doc_ids, starts, np.concatenate(ids)))
        return pa.RecordBatch.from_pydict({"path": [f"{folder}/ids/{name}"], "first_id": [int(doc_ids[0])],
                                           "n_docs": [len(doc_ids)], "n_ids": [int(starts[-1])]})

    def write(batches):
        encoder = piece_encoder(path)
        doc_ids, sizes, ids, held = [], [], [], 0
        for part in text_chunks(batches, "text", 1 << 20):
            found, first = encoder.ids(part.column("text"))
            doc_ids.append(part.column("id").to_numpy())
            sizes.append(np.diff(first) + 1)
            ids.append(np.insert(found, first[1:], end_id))
            held += len(ids[-1])
            if held >= FILE_IDS:
                yield store(doc_ids, sizes, ids)
                doc_ids, sizes, ids, held = [], [], [], 0
        if doc_ids:
            yield store(doc_ids, sizes, ids)

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def stored_documents(manifest: DataFrame) -> DataFrame:
    """Read the files back: each document's id, ``start`` in the whole corpus, ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_id", "n_docs", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, place = fs.FileSystem.from_uri(row["path"])
                with system.open_input_stream(place) as file:
                    tokens = TokenFile(pa.BufferReader(file.read()))
                ids = tokens.ids(0, row["n_ids"]).astype("<u4")
                bounds = tokens.starts.tolist()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.doc_ids, mask=tokens.doc_ids == NO_ID),
                     pa.array(tokens.starts[:-1] + row["before"]), pa.array(np.diff(tokens.starts)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4) \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
