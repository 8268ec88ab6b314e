"""Phrases of a corpus whose words occur together more often than by chance.

1. Hashed counters find which phrases can be frequent. All parts of a frequent phrase are as
   frequent (the Apriori rule), so one threshold serves phrases of every length. A counter
   may hold several phrases, so this lets too many pass, but never too few.
2. The counters that reach the threshold become a bit filter of bounded size. One more pass
   over the texts counts the phrases that it lets through, in each block of text, and a
   grouping adds these counts up. However many phrases there are, the texts are not read again.
3. Every phrase is held against its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import table_path
from .packing import pack, release_memory, unpack
from .words import by_bytes, mix, text_buffer, word_hashes

SPACE, END = 0x20, 0x0A
SLOTS_A_BYTE = 2
PART_BYTES = 16 << 20  # of text, for each part of the counters
FILTER_SLOTS = 1 << 29  # bits of the filter, at most
COUNTERS_A_BIT = 32  # at least
BLOCK_BYTES = 4 << 20  # of text whose phrases are counted together
_PLAIN = np.arange(256, dtype=np.uint8)  # lower case, one kind of space, one end of a piece
_PLAIN[65:91] += 32
_PLAIN[9] = SPACE
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = END
_WEIGHT = mix(np.arange(2001, 2017, dtype=np.uint64)) | np.uint64(1)


def _plain_texts(batches: Iterator[pa.RecordBatch], most: int = 2 << 20) -> Iterator[tuple[str, np.ndarray]]:
    """Languages and the bytes of texts in them: words stand behind one space or an end."""
    release_memory()  # of the task before
    for batch in by_bytes(batches, "text", most):
        for lang in pc.unique(batch.column("lang")):
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            data, begins = text_buffer(texts)
            data = np.insert(_PLAIN[data], begins[1:], END)
            before = np.concatenate([[END], data[:-1]])
            yield lang.as_py(), data[(data != SPACE) | (before != SPACE) & (before != END)]


def _starts(data: np.ndarray) -> np.ndarray:
    outside = (data == SPACE) | (data == END)
    return np.flatnonzero(~outside & np.concatenate([[True], outside[:-1]]))


def _slots(lang: str, data: np.ndarray, starts: np.ndarray, longest: int, slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two words and so on: the phrases' first words and their counters."""
    words, _ = word_hashes(data, np.array([0, len(data)]))
    piece = np.searchsorted(np.flatnonzero(data == END), starts)
    total = np.full(len(words), int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()), np.uint64)
    for k in range(min(longest, len(words))):
        total = total[:len(words) - k] + words[k:] * _WEIGHT[k]
        inside = np.flatnonzero(piece[k:] == piece[:len(piece) - k])
        yield inside, mix(total[inside]) % np.uint64(slots)


def _filter(texts: DataFrame, longest: int, least: int, slots: int, parts: int, share: int) -> np.ndarray:
    """A bit for every ``share`` counters: whether one of them reaches ``least``; counters stop at 65,535."""
    width, least = -(-slots // (parts * share * 8)) * share * 8, min(least, 65535)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _plain_texts(batches):
            found = [x for _, x in _slots(lang, data, _starts(data), longest, slots)]
            if not found:
                continue
            found, times = np.unique(np.concatenate(found), return_counts=True)
            ends = np.searchsorted(found, np.arange(1, parts + 1, dtype=np.uint64) * np.uint64(width))
            runs = [(k, slice(a, b)) for k, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
            yield pa.record_batch([pa.array([k for k, _ in runs], pa.int32()),
                                   pa.array([pack(np.diff(found[run] - np.uint64(k * width), prepend=np.uint64(0)).astype(np.uint32)) for k, run in runs], pa.binary()),
                                   pa.array([pack(np.minimum(times[run], 65535).astype(np.uint16)) for _, run in runs], pa.binary())],
                                  names=["part", "slots", "times"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        part, total = None, np.zeros(width, np.uint16)
        for batch in batches:
            for part, found, times in zip(*(x.to_pylist() for x in batch.columns)):
                found, times = np.cumsum(unpack(found, np.uint32), dtype=np.int64), unpack(times, np.uint16)
                total[found] += np.minimum(times, 65535 - total[found])
        if part is not None:
            bits = np.packbits((total >= least).reshape(-1, share).any(axis=1), bitorder="little")
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([bits.tobytes()], pa.binary())], names=["part", "bits"])

    counted = texts.mapInArrow(count, "part int, slots binary, times binary")
    bits = np.zeros((parts, width // share // 8), np.uint8)
    for row in counted.repartitionById(parts, F.col("part")).mapInArrow(add, "part int, bits binary").collect():  # bounded, see FILTER_SLOTS
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal for equal words, and the words behind the numbers."""
    outside = (data == SPACE) | (data == END)
    ends = np.flatnonzero(outside)
    ends = np.append(ends, len(data))[np.searchsorted(ends, starts)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~outside])]).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), words.dictionary


def _block_counts(texts: DataFrame, bits: np.ndarray, longest: int, slots: int, share: int) -> DataFrame:
    """(lang, phrase, f): how often blocks of text hold each phrase that the filter lets through."""
    known, most = texts.sparkSession.sparkContext.broadcast(bits), BLOCK_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = known.value
        for lang, data in _plain_texts(batches, most):
            starts = _starts(data)
            if not len(starts):
                continue
            word, spelling = _words(data, starts)
            yield _counts(lang, pa.array([""], pa.large_string()), np.array([len(starts)]))
            number = np.zeros(len(starts) + 1, np.int64)  # of the phrase from each word, -1 if it is not frequent
            for k, (first, slot) in enumerate(_slots(lang, data, starts, longest, slots)):
                may = (number[first] >= 0) & (number[first + (k > 0)] >= 0)  # both parts that are one word shorter
                first, bit = first[may], slot[may] // np.uint64(share)
                first = first[passing[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
                _, at, same, times = np.unique(number[first] * len(spelling) + word[first + k], return_index=True, return_inverse=True, return_counts=True)
                number = np.full(len(starts) + 1, -1)
                number[first] = same
                for low in range(0, len(at), 1 << 17):
                    begin = first[at[low:low + (1 << 17)]]
                    parts = [spelling.take(pa.array(word[begin + j])) for j in range(k + 1)]
                    yield _counts(lang, pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), times[low:low + (1 << 17)])

    return texts.mapInArrow(run, "lang string, phrase string, f long")


def _counts(lang: str, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([lang] * len(phrases), pa.string()), phrases.cast(pa.string()), pa.array(times, pa.int64())], names=["lang", "phrase", "f"])


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, f) for phrases of up to ``longest`` words that occur ``least`` times in a language, at least.

    A-Z count as a-z. Phrases don't reach over ``.,;:!?`` or line ends; words are what stands
    between spaces and tabs, and a phrase has one space between them. The empty phrase counts
    all words of a language. A null text is empty, a null language is ``und``. Rows that
    repeat count each time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    slots = 1 << int(SLOTS_A_BYTE * size).bit_length()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    share = max(COUNTERS_A_BIT, -(-slots // FILTER_SLOTS))
    bits = _filter(texts, longest, least, slots, parts, share)
    total = _block_counts(texts, bits, longest, slots, share).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return total.filter((F.col("f") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most_inside: int = 50, best: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of two words or more in each language.

    A phrase that occurs a times is cut in two where the parts, which occur l and r times,
    give the lowest a * a / (l * r); the score is a million times this, rounded down. Phrases
    inside a longer one that has ``most_inside`` percent of their number are left out. n is
    the number of words in the language. Texts are read as by ``phrase_counts``.
    """
    counts = stored(phrase_counts(docs, longest, least, text_col, lang_col), "phrase-counts")
    words = counts.filter("phrase != ''").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    longer = words.filter("size > 1")
    cut = longer.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    piece = lambda first, size: F.concat_ws(" ", F.slice("words", first, size))
    cut = cut.select("lang", "phrase", "a", "cut", piece(F.lit(1), F.col("cut")).alias("left"), piece(F.col("cut") + 1, F.size("words")).alias("right"))
    side = lambda name, number: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(number))
    score = F.expr("cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) "
                   "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (cut.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")))
    inside = (longer.filter("size > 2").select("lang", "f", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("of"))
              .select("lang", "f", "words", "of", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("of") + 1)).alias("first"))
              .groupBy("lang", piece(F.col("first"), F.col("of")).alias("phrase")).agg(F.max("f").alias("holder")))
    left = (scored.join(inside, ["lang", "phrase"], "left").filter(F.col("holder").isNull() | (100 * F.col("holder") < most_inside * F.col("a")))
            .select("lang", "phrase", "a", "low.l", "low.r", "low.score"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    top = left.withColumn("rank", rank).filter(F.col("rank") <= best)
    totals = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of two and three words in each language of the documents."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
