"""Finding test items of a benchmark in training documents, edited copies included.

Rare runs of three words seed the search: where a document has one that a test item has
too, the words around it are aligned with the item (Smith-Waterman over words), so changed,
missing and added words lower the score instead of hiding the copy. Items too short for that
are found as exact copies. In scripts without spaces each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .words import by_bytes, shingle_hashes, text_buffer, word_hashes

SEED_WORDS = 3
RARE = 1e-6  # a seed may be expected once in a million words by the frequencies of its words
SIMILARITY = 0.5
COPIED_WORDS = 20
FEWEST_WORDS = 8  # shorter items are found as exact copies only; two characters of a script without spaces make a word here
SLICE_WORDS = 1 << 21  # words of test items that a task holds at once
MATCH, MISMATCH, GAP = 2, -1, -1


_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts and where each text begins; characters of scripts without spaces are words."""
    data, begins = text_buffer(column)
    if (data >= 0xE0).any():  # only characters of three bytes and more can be of such a script
        data, begins = text_buffer(pc.replace_substring_regex(column.cast(pa.large_string()), _UNSPACED, r" \1 "))
    return word_hashes(data, begins)


def _item_words(items: list[tuple]) -> tuple[list[tuple[int, np.ndarray]], list[tuple[int, np.ndarray]]]:
    """Items to align and items to find as exact copies, each as (item, words)."""
    texts = pa.array([text for _, text in items], pa.string())
    words, first = _words_of(texts)
    characters = pc.count_substring_regex(texts, _UNSPACED).to_pylist()
    long, short = [], []
    for (item, _), a, b, n in zip(items, first, first[1:], characters):
        if b > a:
            (long if b - a - n / 2 >= FEWEST_WORDS else short).append((item, words[a:b]))
    return long, short


def _exact_copies_of(docs: DataFrame, text_col: str, items: list[tuple[int, np.ndarray]]) -> DataFrame:
    """Where documents hold all words of an item in a row, the last place of each."""
    by_size = {}
    for size in {len(words) for _, words in items}:
        own = sorted((int(shingle_hashes(words, size)[0]), item) for item, words in items if len(words) == size)
        by_size[size] = np.array([h for h, _ in own], np.uint64), np.array([item for _, item in own], np.int64)
    sent = docs.sparkSession.sparkContext.broadcast(by_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words, first = _words_of(batch.column("text"))
            for size, (hashes, ids) in sent.value.items():
                if len(words) < size:
                    continue
                runs = shingle_hashes(words, size)
                low, high = np.searchsorted(hashes, runs, "left"), np.searchsorted(hashes, runs, "right")
                at = np.flatnonzero(high > low)
                doc = np.searchsorted(first, at, "right") - 1
                inside = at + size <= first[doc + 1]
                last = {(d, low[k]): k for d, k in zip(doc[inside].tolist(), at[inside].tolist())}
                found = [(d, item, k + size - 1 - first[d]) for (d, _), k in last.items() for item in ids[low[k]:high[k]]]
                if found:
                    doc, item, end = map(np.array, zip(*found))
                    yield pa.record_batch([batch.column("id").take(pa.array(doc)), item, np.ones(len(item)), end],
                                          names=["doc_id", "item_id", "similarity", "last_word"])

    return docs.select("id", F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, item_id long, similarity double, last_word long")


def _word_shares(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """How much of the whole corpus each word of the sorted vocabulary makes up."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(known.value), np.int64), 0
        for batch in by_bytes(batches, "text"):
            words, _ = _words_of(batch.column("text"))
            at = np.minimum(np.searchsorted(known.value, words), len(counts) - 1)
            counts += np.bincount(at[known.value[at] == words], minlength=len(counts))
            total += len(words)
        found = np.flatnonzero(counts)
        yield pa.record_batch([np.append(found, -1), np.append(counts[found], total)], names=["word", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = {word: n for word, n in rows}
    return np.array([counts.get(k, 0) for k in range(len(vocabulary))]) / max(1, counts.get(-1, 0))


def _rare_seeds(items: list[tuple[int, np.ndarray]], vocabulary: np.ndarray, shares: np.ndarray):
    """Sorted seed hashes with the item and position of each; an item keeps its rarest quarter at least."""
    seeds, owners, places = [], [], []
    for k, (_, words) in enumerate(items):
        share = shares[np.searchsorted(vocabulary, words)]
        expected = np.prod([share[j:len(share) - SEED_WORDS + 1 + j] for j in range(SEED_WORDS)], axis=0)
        rare = np.flatnonzero(expected <= max(RARE, np.quantile(expected, 0.25)))
        seeds.append(shingle_hashes(words, SEED_WORDS)[rare])
        owners.append(np.full(len(rare), k))
        places.append(rare)
    seeds, owners, places = map(np.concatenate, (seeds, owners, places))
    order = np.argsort(seeds, kind="stable")
    return seeds[order], owners[order], places[order]


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the best local alignment's score and where it ends in the window.

    Rows hold word hashes, filled up with 0 in items and 1 in windows.
    """
    steps = -GAP * np.arange(windows.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), windows.shape[1] + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for k in range(items.shape[1]):
        grown = np.maximum(row + GAP, 0)
        grown[:, 1:] = np.maximum(grown[:, 1:], row[:, :-1] + np.where(windows == items[:, k:k + 1], MATCH, MISMATCH))
        row = np.maximum.accumulate(grown + steps, axis=1) - steps
        top = row.argmax(axis=1)
        value = row[np.arange(len(row)), top]
        end = np.where(value > best, top - 1, end)
        best = np.maximum(best, value)
    return best, end


def _scores(words: np.ndarray, windows: list[tuple[int, int, int]], items: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Alignment scores and last aligned words of (item, from, to) windows, in batches of like lengths."""
    scores, ends = np.zeros(len(windows), np.int64), np.zeros(len(windows), np.int64)
    order = sorted(range(len(windows)), key=lambda i: windows[i][2] - windows[i][1])
    while order:
        widest = windows[order[-1]][2] - windows[order[-1]][1]
        some = order[-max(1, (1 << 19) // widest):]
        del order[-len(some):]
        a = np.zeros((len(some), max(len(items[windows[i][0]][1]) for i in some)), np.uint64)
        b = np.ones((len(some), widest), np.uint64)
        for row, i in enumerate(some):
            item, start, stop = windows[i]
            a[row, :len(items[item][1])], b[row, :stop - start] = items[item][1], words[start:stop]
        scores[some], last = align(a, b)
        ends[some] = last + [windows[i][1] for i in some]
    return scores, ends


def _leaks_of(docs: DataFrame, text_col: str, items: list[tuple[int, np.ndarray]]) -> DataFrame:
    vocabulary = np.unique(np.concatenate([w for _, w in items]))
    seeds, owners, places = _rare_seeds(items, vocabulary, _word_shares(docs, text_col, vocabulary))
    bits = max(16, int(16 * len(seeds) - 1).bit_length())
    sent = docs.sparkSession.sparkContext.broadcast((items, seeds, owners, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, seeds, owners, places = sent.value
        lengths = np.array([len(w) for _, w in items])
        maybe = np.zeros(1 << bits, bool)
        maybe[seeds >> np.uint64(64 - bits)] = True
        for batch in by_bytes(batches, "text"):
            words, first = _words_of(batch.column("text"))
            if len(words) < SEED_WORDS:
                continue
            runs = shingle_hashes(words, SEED_WORDS)
            at = np.flatnonzero(maybe[runs >> np.uint64(64 - bits)])
            low, high = np.searchsorted(seeds, runs[at], "left"), np.searchsorted(seeds, runs[at], "right")
            hit = np.repeat(low - np.cumsum(high - low) + high - low, high - low) + np.arange((high - low).sum())
            at = np.repeat(at, high - low)
            doc = np.searchsorted(first, at, "right") - 1
            inside = at + SEED_WORDS <= first[doc + 1]
            at, doc, hit = at[inside], doc[inside], hit[inside]
            if not len(at):
                continue
            # Seeds that suggest about the same place of an item in a text share a window.
            item, begins = owners[hit], at - places[hit]
            order = np.lexsort((begins, item, doc))
            doc, item, begins = doc[order], item[order], begins[order]
            slack = lengths[item] // 4 + 2
            new = np.ones(len(doc), bool)
            new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(begins) > slack[1:])
            start, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(doc)) - 1
            doc, item, slack = doc[start], item[start], slack[start]
            windows = list(zip(item.tolist(), np.maximum(begins[start] - slack, first[doc]).tolist(),
                               np.minimum(begins[last] + lengths[item] + slack, first[doc + 1]).tolist()))
            scores, ends = _scores(words, windows, items)
            found = np.flatnonzero(scores >= MATCH * np.minimum(SIMILARITY * lengths[item], COPIED_WORDS))
            best = {}
            for k in found[np.argsort(scores[found], kind="stable")].tolist():
                best[doc[k], item[k]] = k
            kept = np.array(sorted(best.values()), np.int64)
            yield pa.record_batch([batch.column("id").take(pa.array(doc[kept])), pa.array([items[k][0] for k in item[kept]], pa.int64()),
                                   scores[kept] / (MATCH * lengths[item[kept]]), ends[kept] - first[doc[kept]]],
                                  names=["doc_id", "item_id", "similarity", "last_word"])

    return docs.select("id", F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, item_id long, similarity double, last_word long")


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity, last_word) for every test item that a document holds.

    similarity is the alignment's score as a share of that of a whole copy. An item counts
    as held from half of it on, or from 20 words. last_word is the index of the last
    aligned word in the document. Items of fewer than 8 words count only as exact copies, and
    a single common word as an item is found wherever it occurs. Null texts hold nothing. In
    scripts without spaces each character is a word. Documents that repeat
    give repeated rows. Benchmarks are cut into slices that fit a task, with one search each.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias(text_col))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    slices = int(size // SLICE_WORDS) + 1
    found = []
    for k in range(slices):
        long, short = _item_words([tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).collect()])
        found += [search(docs, text_col, own) for own, search in ((long, _leaks_of), (short, _exact_copies_of)) if own]
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, last_word long")
    return reduce(DataFrame.unionByName, found)


def documents_with_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return leaked_items(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
