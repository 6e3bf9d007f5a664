"""Token counts of documents, without keeping any token ids.

Arrow batches are cut into parts of about equal bytes of text, long texts are
cut at safe boundaries (:mod:`stormline.llm.pieces`), and only lengths leave the
worker. A null or empty text has no bytes and no tokens. Repeated rows each get
their row. No shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.llm.pieces import default_tokenizer, piece_encoder
from stormline.llm.words import text_buffer, text_chunks

BATCH_BYTES = 1 << 20


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each row.

    ``tokenizer_file`` must be readable at the same path on every executor.
    """
    path = tokenizer_file or default_tokenizer()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches):
        encoder = piece_encoder(path)
        for part in text_chunks(batches, "text", BATCH_BYTES):
            sizes = np.diff(text_buffer(part.column("text"))[1])
            tokens = encoder.counts(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                [id_column, "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(run, f"`{id_column}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
