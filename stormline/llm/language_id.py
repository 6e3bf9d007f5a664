"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window's bytes; each filter keeps its
strongest response, and a softmax over those gives the language. The network is
trained in numpy on a bounded sample of labelled texts, then applied to every
window of every whole text; a text's probabilities are the mean over its windows,
weighted by their bytes.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and so
is every text when no labelled text was given. Repeated rows each get their row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormline.llm.words import text_buffer, text_chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_TEXTS = 500
SAMPLE_CHARS = 1500
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Weights: per width (place, byte, filter) and its bias, then the output layer."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each window, and where it occurs."""
        best, places = [], []
        for weights, bias in zip(self.filters, self.biases):
            span = windows.shape[1] - len(weights) + 1
            response = weights[0][windows[:, :span]]
            for shift in range(1, len(weights)):
                response += weights[shift][windows[:, shift:shift + span]]
            best.append(response.max(axis=1) + bias)
            places.append(response)
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        parts = [self.responses(windows[i:i + 64])[0] for i in range(0, len(windows), 64)]
        return _softmax(np.concatenate(parts) @ self.output + self.offset)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def byte_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows of fixed length, the last one filled with spaces.

    Returns the windows, each one's text number and its bytes of text.
    """
    counts = -(-np.diff(offsets) // WINDOW)
    texts = np.repeat(np.arange(len(counts)), counts)
    order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][texts] + order * WINDOW
    sizes = np.minimum(offsets[1:][texts] - starts, WINDOW)
    padded = np.concatenate([data, np.full(WINDOW, 0x20, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    windows[np.arange(WINDOW) >= sizes[:, None]] = 0x20
    return windows, texts, sizes


def train(texts: list[str], languages: list[str], steps: int = 600, batch: int = 64, rate: float = 0.01,
          seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam on random windows, long and short, of the given texts."""
    draw = np.random.default_rng(seed)
    names = sorted(set(languages))
    answers = np.array([names.index(x) for x in languages])
    of_language = [np.flatnonzero(answers == i) for i in range(len(names))]
    raw = [np.frombuffer(text.encode() or b" ", np.uint8) for text in texts]
    wide = len(WIDTHS) * FILTERS
    model = ByteNetwork(names, [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                        draw.normal(0, 0.1, (wide, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    weights = [*model.filters, *model.biases, model.output, model.offset]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        wanted = draw.integers(0, len(names), batch)
        windows = np.full((batch, WINDOW), 0x20, np.uint8)
        for row, language in enumerate(wanted):
            text = raw[draw.choice(of_language[language])]
            size = min(len(text), WINDOW if draw.random() < 0.6 else int(draw.integers(16, WINDOW)))
            start = int(draw.integers(0, len(text) - size + 1))
            windows[row, :size] = text[start:start + size]
        hidden, responses = model.responses(windows)
        error = _softmax(hidden @ model.output + model.offset)
        error[np.arange(batch), wanted] -= 1
        error /= batch
        back = (error @ model.output.T) * (hidden > 0)
        slopes: list[np.ndarray] = []
        for number, response in enumerate(responses):
            slope, part = np.zeros_like(model.filters[number]), back[:, number * FILTERS:(number + 1) * FILTERS]
            place = response.argmax(axis=1)
            for shift in range(WIDTHS[number]):
                seen = np.take_along_axis(windows, place + shift, axis=1)
                np.add.at(slope[shift], (seen, np.arange(FILTERS)[None, :]), part)
            slopes.append(slope)
        slopes += [back[:, i * FILTERS:(i + 1) * FILTERS].sum(axis=0) for i in range(len(WIDTHS))]
        slopes += [hidden.T @ error, error.sum(axis=0)]
        for weight, slope, mean, square in zip(weights, slopes, first, second):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return model


def labelled_sample(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang", texts: int = SAMPLE_TEXTS) -> list[tuple[str, str]]:
    """At most ``texts`` (text, language) pairs of each language, the same ones in every run.

    Of a long text, ``SAMPLE_CHARS`` characters from a place that its id decides.
    """
    code = F.xxhash64(F.col(id_column))
    text = F.col(text_column).cast("string")
    start = F.pmod(code, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    order = Window.partitionBy("language").orderBy("code", "text")
    rows = docs.where(F.col(language_column).isNotNull() & (F.length(text) > 0)) \
        .select(F.col(language_column).alias("language"), code.alias("code"),
                F.substring(text, start, F.lit(SAMPLE_CHARS)).alias("text")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts).collect()
    return [(r["text"], r["language"]) for r in sorted(rows, key=lambda r: (r["language"], r["rank"]))]


def identify(docs: DataFrame, model: ByteNetwork | None, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and its ``score`` for each row, from all windows of the whole text."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches):
        for part in text_chunks(batches, "text"):
            text = part.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
            if model and lettered.any():
                windows, owners, sizes = byte_windows(*text_buffer(text))
                chances = model.probabilities(windows) * sizes[:, None]
                total = np.stack([np.bincount(owners, column, len(part)) for column in chances.T], axis=1)
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
                names[lettered] = np.array(model.languages, object)[total.argmax(axis=1)][lettered]
                scores[lettered] = np.clip(total.max(axis=1), 0, 1)[lettered]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores)],
                                             [id_column, "lang_pred", "score"])

    return rows.mapInArrow(run, f"`{id_column}` {id_type}, lang_pred string, score double")
