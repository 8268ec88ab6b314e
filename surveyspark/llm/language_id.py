"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide over the
window's bytes, each keeps its highest response (max pooling), and a softmax over these
gives the languages' probabilities. A text's score is the mean over all its windows.
The network is trained here, in numpy, on a bounded number of windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .words import by_bytes, text_buffer

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
TEXTS_PER_LANGUAGE = 1500
UPDATES = 600
BATCH = 64
UNKNOWN = "und"
# ASCII capitals count as small letters, digits and other ASCII signs as a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


@dataclass
class ByteNetwork:
    """filters[w]: (width, 256, FILTERS) responses of each byte at each place of the filter."""
    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of every filter in every window, and where it was."""
        values, places = [], []
        for table in self.filters:
            span = windows.shape[1] - len(table) + 1
            response = table[0][windows[:, :span]]
            for k in range(1, len(table)):
                response += table[k][windows[:, k:k + span]]
            at = response.argmax(axis=1)
            places.append(at)
            values.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(values, axis=1), 0), np.concatenate(places, axis=1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes as windows of equal length, and each window's text; the last one reaches back."""
    sizes = np.diff(begins)
    count = np.maximum(1, -(-sizes // WINDOW))
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    start = np.maximum(np.minimum(start, sizes[text] - WINDOW), 0)
    at = start[:, None] + np.arange(WINDOW)
    inside = at < sizes[text][:, None]
    padded = np.append(_FOLD[data], np.uint8(32))
    return padded[np.where(inside, at + begins[text][:, None], len(data))], text


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 1) -> ByteNetwork:
    """Fit the network by Adam on cross-entropy; only the places of the maxima get gradients."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(languages, [rng.normal(0, 0.3 / w ** 0.5, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.output, net.bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    while step < UPDATES:
        order = rng.permutation(len(windows))
        for start in range(0, len(order), BATCH):
            some = order[start:start + BATCH]
            x = windows[some]
            pooled, places = net.pooled(x)
            error = net.probabilities(pooled)
            error[np.arange(len(some)), labels[some]] -= 1
            error /= len(some)
            back = (error @ net.output.T) * (pooled > 0)
            gradients = []
            for w, table in enumerate(net.filters):
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                gradient = np.zeros_like(table)
                for k in range(len(table)):
                    np.add.at(gradient[k], (np.take_along_axis(x, places[:, own] + k, 1), np.arange(FILTERS)), back[:, own])
                gradients.append(gradient)
            step += 1
            for w, m, s, g in zip(weights, means, squares, [*gradients, pooled.T @ error, error.sum(axis=0)]):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from the rows where ``labelled`` holds and the language is known; None without any.

    The sample has about ``texts_per_language`` texts of each language, chosen by a hash of
    their ids, and one window from anywhere in each.
    """
    rows = docs.filter(labelled & F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = {lang: n for lang, n in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))))
    drawn = lambda salt: F.pmod(F.xxhash64(F.col(id_col), F.lit(salt)), F.lit(1 << 20)) / (1 << 20)
    start = F.floor(drawn("place") * F.greatest(F.length(text_col) - WINDOW, F.lit(0))).cast("int") + 1
    sample = (rows.filter(drawn("text") < share[F.col(lang_col)])
              .select(F.substring(F.col(text_col), start, F.lit(WINDOW)).alias("text"), F.col(lang_col).alias("lang")).toArrow())
    languages = sorted(counts)
    windows, text = windows_of(*text_buffer(sample.column("text").combine_chunks()))
    return train(windows, np.array([languages.index(x) for x in sample.column("lang").to_pylist()])[text], languages)


def with_language(docs: DataFrame, net: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, from all of each text.

    score is the mean probability of the language. A text that is null or has no letter
    gets ``und`` and 0, as every text does without a network. Columns of ``docs`` with
    these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}).schema
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    sent, kept = docs.sparkSession.sparkContext.broadcast(net), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = sent.value
        for batch in by_bytes(batches, text_col, 1 << 20):
            windows, text = windows_of(*text_buffer(batch.column(text_col)))
            found = np.concatenate([net.probabilities(net.pooled(windows[k:k + 256])[0]) for k in range(0, len(windows), 256)])
            mean = np.add.reduceat(found, np.flatnonzero(np.diff(text, prepend=-1))) / np.bincount(text)[:, None]
            letters = np.array(batch.column("_letters").fill_null(False).to_pylist())
            best = mean.argmax(axis=1)
            yield pa.record_batch([*(batch.column(x) for x in kept), pa.array([net.languages[k] if x else UNKNOWN for k, x in zip(best, letters)]),
                                   np.where(letters, np.minimum(mean.max(axis=1), 1), 0).astype(np.float64)], names=schema.names)

    return docs.withColumn("_letters", F.rlike(text_col, F.lit(r"\p{L}"))).mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; a third of the ids is held out from learning."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = with_language(docs.select("doc_id", "text"), fit(docs, ~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
