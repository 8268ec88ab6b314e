"""Toxicity of texts, by a support vector machine with a string kernel.

The kernel compares words by the letter triples they have in common in order, gaps
allowed at a discount, so a word with inserted, changed or added letters stays close to the
original. Labels belong to whole texts, of which a few words at most are insults: the
machine learns which (multiple-instance learning), and a text is as toxic as its worst word.
Neighbouring words of up to three letters also count as one word, joined, so spaces inside an
insult don't hide it.

Training works on the kernel's values at a few hundred landmark words (Nyström's method).
As the kernel is a sum over triples, the trained machine is a weight for each triple, and
scoring a word needs no landmark any more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .words import by_bytes

LETTERS = 40  # codes: 0 for what is no letter, a-z, others by a hash; the last marks a word's ends
SPAN = 6  # letters from the first to the last of a triple, gaps included
DISCOUNT = 0.6  # for each letter skipped
PIECE = 16  # longer words are scored in overlapping pieces of this length
LANDMARKS = 256
COST = 100.0
TEXTS_PER_CLASS = 1200
THRESHOLD = 0.3
KEPT_WORDS = 1 << 20
LEANING = 10  # a word of clean texts may be an insult if toxic texts have it so many times as often
_SHORT_WORDS = re.compile(r"(?<!\S)\S{1,3}(?:\s+\S{1,3}(?!\S))+")
_TRIPLES = [(j, k, DISCOUNT ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]
_CODES = np.array([ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) * 40503 % 12 if c.isalpha() else 0 for c in map(chr, range(1 << 16))], np.int64)


def joined_words(text: str) -> set[str]:
    """Each run of neighbouring very short words as one word."""
    return {"".join(run.split()) for run in _SHORT_WORDS.findall(text)}


def pieces_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of the words' pieces, filled up with -1, and the word each belongs to."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    flat = np.frombuffer("".join(f"\0{w}\0" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _CODES[np.minimum(flat, len(_CODES) - 1)]
    ends = np.cumsum(sizes)
    codes[ends - 1] = codes[ends - sizes] = LETTERS - 1
    count = np.maximum(1, -(-(sizes - PIECE) // (PIECE // 2)) + 1)
    word = np.repeat(np.arange(len(words)), count)
    start = (np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)) * (PIECE // 2)
    at = start[:, None] + np.arange(PIECE)
    return np.where(at < sizes[word][:, None], np.append(codes, -1)[np.minimum(at + (ends - sizes)[word][:, None], len(codes))], -1), word


def triples_of(pieces: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index and weight of the pieces' triples, one place after another; weight 0 where there is none."""
    letter = pieces > 0
    for i in range(PIECE - 2):
        for j, k, weight in _TRIPLES:
            if i + k < PIECE:
                there = letter[:, i] & letter[:, i + j] & letter[:, i + k]
                yield np.where(there, (pieces[:, i] * LETTERS + pieces[:, i + j]) * LETTERS + pieces[:, i + k], 0), there * np.float32(weight)


def weigh(pieces: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The pieces' triples summed over the table's rows, on pieces of unit length."""
    total, norm = np.zeros((len(pieces), *table.shape[1:]), np.float32), np.full(len(pieces), 1e-6, np.float32)
    for index, weight in triples_of(pieces):
        total += table[index] * weight.reshape(-1, *[1] * (table.ndim - 1))
        norm += weight * weight
    return total / np.sqrt(norm).reshape(-1, *[1] * (table.ndim - 1))


@dataclass
class WordMachine:
    triples: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.empty(0)
        pieces, word = pieces_of(words)
        found = np.concatenate([weigh(pieces[k:k + 8192], self.triples) for k in range(0, len(pieces), 8192)])
        return np.maximum.reduceat(found, np.flatnonzero(np.diff(word, prepend=-1))) + self.bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps on its active rows."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        active = y * (x @ weights) < 1
        a = x[active] * cost[active, None]
        weights = np.linalg.solve(x[active].T @ a + np.eye(x.shape[1]), a.T @ y[active])
    return weights


def _likely_insults(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Words of toxic texts that clean texts hardly have, as a whole or in a run of four letters."""
    runs = lambda word: {f"^{word}$", *(f"^{word}$"[k:k + 4] for k in range(max(1, len(word) - 1)))}
    of = {word: runs(word) for text in toxic for word in text}
    held = [Counter(run for text in texts for run in set().union(*map(of.get if texts is toxic else runs, text))) for texts in (toxic, clean)]
    strong = {run for run, n in held[0].items() if n >= 3 and n * (len(clean) + 1) >= 30 * (held[1][run] + 1) * len(toxic)}
    return {word for word, own in of.items() if own & strong}


def _innocent(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Words of clean texts, without those that toxic texts have far more often: a clean text may quote an insult."""
    held = [Counter(word for text in texts for word in set(text)) for texts in (toxic, clean)]
    return {word for word, n in held[1].items() if held[0][word] < 3 or held[0][word] * len(clean) < LEANING * n * len(toxic)}


def train(toxic: list[list[str]], clean: list[list[str]], seed: int = 1) -> WordMachine:
    """Learn from the distinct words of toxic and of clean texts."""
    rng = np.random.default_rng(seed)
    innocent = sorted(_innocent(toxic, clean))
    insults = _likely_insults(toxic, clean) - set(innocent)
    innocent = [innocent[k] for k in rng.permutation(len(innocent))]
    hard = innocent[:4000]
    words = sorted({word for text in [*toxic, *clean] for word in text})
    number = {word: k for k, word in enumerate(words)}
    texts = [np.array([number[word] for word in text], np.int64) for text in [*toxic, *clean]]
    machine = WordMachine(np.zeros(LETTERS ** 3, np.float32), -1.0)
    for _ in range(4):
        bad = sorted(insults)
        if not bad:
            return machine
        marks = [bad[k] for k in rng.permutation(len(bad))[:LANDMARKS // 2]] + hard[:LANDMARKS // 4] + hard[-LANDMARKS // 4:]
        pieces, word = pieces_of(marks)
        pieces = pieces[np.unique(word, return_index=True)[1]]
        table = np.zeros((LETTERS ** 3, len(marks)), np.float32)
        norm = np.full(len(marks), 1e-6, np.float32)
        for index, weight in triples_of(pieces):
            table[index, np.arange(len(marks))] += weight
            norm += weight * weight
        table /= np.sqrt(norm)
        values, vectors = np.linalg.eigh(weigh(pieces, table).astype(np.float64))
        kept = values > 1e-4 * values[-1]
        nystrom = vectors[:, kept] / np.sqrt(values[kept])
        pieces, word = pieces_of(bad[:6000] + hard)
        label = np.where(word < min(len(bad), 6000), 1.0, -1.0)
        features = np.concatenate([weigh(pieces[k:k + 2048], table) for k in range(0, len(pieces), 2048)]) @ nystrom
        cost = np.where(label > 0, COST * max(1, (label < 0).sum() / (label > 0).sum()) ** 0.5, COST)
        weights = _support_vectors(features, label, cost)
        machine = WordMachine((table @ (nystrom @ weights[:-1]).astype(np.float32)), float(weights[-1]))
        # Clean words near the margin are learned from next, and toxic texts' worst words if none is beyond it.
        margins = machine.margins(words)
        hard = list(dict.fromkeys([innocent[k] for k in np.argsort(-margins[[number[w] for w in innocent]])[:4000]] + innocent[:2000]))
        insults |= {words[k] for text in texts[:len(toxic)] if len(text) and -0.5 < margins[k := text[margins[text].argmax()]] < 0} - set(innocent)
    margins = machine.margins(words)
    worst = np.array([margins[text].max() if len(text) else machine.bias for text in texts])
    target = np.where(np.arange(len(worst)) < len(toxic), (len(toxic) + 1) / (len(toxic) + 2), 1 / (len(clean) + 2))
    x = np.column_stack([worst, np.ones(len(worst))])
    line = np.array([1.0, 0.0])
    for _ in range(30):  # logistic regression of the labels on the worst words' margins
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * line)
    machine.slope, machine.offset = map(float, line)
    return machine


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}&&[^-.'*_]]+"))


def _with_joined_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column("words").to_pylist(), batch.column("text").to_pylist())
        words = [[*(own or ()), *joined_words((text or "").lower())] for own, text in texts]
        yield pa.record_batch([batch.column("label"), pa.array(words, pa.list_(pa.string()))], names=["label", "words"])


def fit(docs: DataFrame, labels: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", texts_per_class: int = TEXTS_PER_CLASS) -> WordMachine:
    """Learn from about ``texts_per_class`` toxic and as many clean texts, chosen by a hash of their ids."""
    rows = labels.filter(labelled & F.col(label_col).isin(0, 1)).select(id_col, label_col)
    counts = {label: n for label, n in rows.groupBy(label_col).count().collect()}
    share = F.when(F.col(label_col) == 1, texts_per_class / counts.get(1, 1)).otherwise(texts_per_class / counts.get(0, 1))
    sample = rows.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / (1 << 20) < share)
    found = docs.join(F.broadcast(sample), id_col).select(
        F.col(label_col).cast("int").alias("label"), _words(F.col(text_col)).alias("words"), F.col(text_col).alias("text")) \
        .mapInArrow(_with_joined_words, "label int, words array<string>").toArrow().to_pylist()
    texts = [[[w for x in r["words"] or [] if (w := x.strip("-.'*_"))] for r in found if r["label"] == label] for label in (1, 0)]
    return train(*texts)


def score(docs: DataFrame, machine: WordMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score, predicted, worst_word) for every row of ``docs``, from all of its words
    and joined short words.

    score is the probability that the text is toxic, predicted is 1 from THRESHOLD on. A
    null or empty text has no word and gets the score of the most innocent one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = sent.value
        known: dict[str, float] = {}
        for batch in by_bytes(batches, "text"):
            texts = [{*x.split(), *joined_words(x)} for x in ((x or "").lower() for x in batch.column("text").to_pylist())]
            if len(known) > KEPT_WORDS:
                known.clear()
            new = list(set().union(*texts) - known.keys())
            known.update(zip(new, machine.margins([x.strip("\"#$%&()+,/:;<=>?@[\\]^`{|}~!-.'*_") for x in new]).tolist()))
            worst = [max(x, key=lambda w: (known[w], w), default=None) for x in texts]
            chance = machine.probability(np.array([-10.0 if w is None else known[w] for w in worst]))
            yield pa.record_batch([batch.column("id"), chance, (chance >= THRESHOLD).astype(np.int32), pa.array(worst, pa.string())],
                                  names=["id", "score", "predicted", "worst_word"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, score double, predicted int, worst_word string").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a quarter of the ids is held out from learning."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = score(docs, fit(docs, labels, ~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "worst_word")
