"""Jaccard join of documents on their word shingles.

1. Each text becomes the set of its distinct 5-word shingles. Equal sets are one class
   from here on, so exact copies cost nothing further.
2. Shingles are dealt over buckets by their hash; a bucket finds which of them occur in
   several sets and in how many. Shingles of a single set can't match anything.
3. A set can only link if its partner holds all but a quarter of it. So one of its few
   rarest shared shingles (its prefix) is also in the partner's prefix. Sets that share a
   prefix shingle and a size band form a tile.
4. In a tile, every set is first compared with one hub, the set with the fewest shingles
   of its own. This joins dense groups of copies with as many comparisons as sets. Then
   only pairs that are still in different components are compared.
5. A comparison first bounds the overlap from above by the bits in which the two sets'
   bitmap signatures differ, and then intersects the sorted shingles.

No step collects a tile, and no link is lost: pairs that are never compared are in one
component already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import stored
from ..sources.tables import table_path
from .words import by_bytes, mix, shingle_sets

PERCENT = 75
# Shingles travel as the low 6 bytes of their hashes: within two texts these stay distinct.
# The upper 2 bytes then take the number of sets that hold a shingle, up to the largest
# number that fits. Sorted as numbers, the shingles of a set so stand from rare to frequent.
HASH_BYTES = 6
MOST_HELD = (1 << 15) - 1


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set: the sum of its hashes, which any order gives."""
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def shingle_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set_id) for every row; set_id is null for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sets = list(shingle_sets(batch.column("text")))
            yield pa.record_batch([batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())],
                                  names=["id", "n_shingles", "set_id"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, set_id long")


def _dealt(docs: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """Blocks of shingles by bucket: the names of their sets, how many each has there, all hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sets = {_set_id(s): s for s in shingle_sets(batch.column("text")) if len(s)}
            if not sets:
                continue
            names, hashes = np.array(list(sets), np.int64), np.concatenate(list(sets.values()))
            bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            owner = np.repeat(np.arange(len(names)), [len(s) for s in sets.values()])[order]
            short = hashes[order].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            rows = []
            for k in np.flatnonzero(np.diff(ends, prepend=0)):
                part = slice(ends[k - 1] if k else 0, ends[k])
                of, count = np.unique(owner[part], return_counts=True)
                of, count = np.repeat(of, -(-count // 255)), np.concatenate([[255] * ((c - 1) // 255) + [(c - 1) % 255 + 1] for c in count.tolist()])
                rows.append((k, names[of].tobytes(), count.astype(np.uint8).tobytes(), short[part].tobytes()))
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], schema=pa.schema(
                [("bucket", pa.int32()), *((x, pa.binary()) for x in ("names", "counts", "hashes"))]))

    blocks = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket int, names binary, counts binary, hashes binary")
    return blocks.repartitionById(buckets, F.col("bucket"))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of one bucket that several sets hold: a row for each holder."""
    blocks = [x for batch in batches for x in zip(*(batch.column(k).to_pylist() for k in ("names", "counts", "hashes")))]
    if not blocks:
        return
    names, counts, packed = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*blocks), (np.int64, np.uint8, np.uint8)))
    del blocks
    hashes = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    hashes[:, :HASH_BYTES] = packed.reshape(-1, HASH_BYTES)
    hashes = hashes.view(np.int64).ravel()
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    keep = order[np.append(same, False) | np.insert(same, 0, False)]
    names, hashes = np.repeat(names, counts)[keep], hashes[keep]
    order = np.lexsort((names, hashes))  # a set may come from several batches
    names, hashes = names[order], hashes[order]
    first = np.ones(len(names), bool)
    first[1:] = (np.diff(names) != 0) | (np.diff(hashes) != 0)
    names, hashes = names[first], hashes[first]
    _, group, held = np.unique(hashes, return_inverse=True, return_counts=True)
    held = held[group]
    ranked = hashes | np.minimum(held, MOST_HELD) << 8 * HASH_BYTES
    for k in range(0, len(names), 1 << 17):
        part = slice(k, k + (1 << 17))
        yield pa.record_batch([names[part], ranked[part]], names=["set_id", "shingle"]).filter(pa.array(held[part] > 1))


def _described(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with their sorted shared shingles, a bitmap signature and the prefix, rarest first.

    A bit of the signature tells whether an odd number of shingles fell on it, so two
    sets differ in at least as many shingles as their signatures in bits. There are four
    bits or more for each shingle, in a power of two, so that a longer one folds to a
    shorter one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, shingles, signatures, prefixes = [], [], [], []
            for n, held in zip(batch.column("n").to_pylist(), batch.column("held")):
                ranked = np.sort(held.values.to_numpy())
                bits = 1 << max(6, (4 * n - 1).bit_length())
                odd = np.bincount((ranked >> 8) % bits, minlength=bits) & 1
                shared.append(len(ranked))
                shingles.append(ranked.tobytes())
                signatures.append(np.packbits(odd.astype(np.uint8)).tobytes())
                prefixes.append(ranked[:len(ranked) - -(-percent * n // 100) + 1])
            yield pa.record_batch([batch.column("set_id"), batch.column("n"), pa.array(shared, pa.int64()), pa.array(shingles, pa.binary()),
                                   pa.array(signatures, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                                  names=["set_id", "n", "shared", "shingles", "signature", "prefix"])

    return sets.mapInArrow(run, "set_id long, n long, shared long, shingles binary, signature binary, prefix array<long>")


def _overlap_bound(shared_a: int, shared_b: int, a: pa.Buffer, b: pa.Buffer) -> int:
    """The most shingles that two sets can have in common, from their signatures."""
    a, b = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    differing = np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0))
    return (shared_a + shared_b - int(differing.sum())) // 2


def _overlap(shared_a: int, shared_b: int, a: pa.Buffer, b: pa.Buffer) -> int:
    return len(np.intersect1d(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), assume_unique=True))


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that link: first by signatures, then exactly."""
    def passing(pairs: DataFrame, column: str, overlap: Callable[[int, int, pa.Buffer, pa.Buffer], int]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = [batch.column(x).to_numpy() for x in ("n_a", "n_b", "shared_a", "shared_b")]
                both = np.array([overlap(int(i), int(j), x.as_buffer(), y.as_buffer()) for i, j, x, y in zip(
                    *sizes[2:], batch.column("of_a"), batch.column("of_b"))], np.int64)
                yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * (sizes[0] + sizes[1] - both)))

        for x in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"shared_{x}"),
                                           F.col(column).alias(f"of_{x}")), x)
        return pairs.mapInArrow(run, "a long, b long")

    return passing(passing(pairs, "signature", _overlap_bound), "shingles", _overlap)


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """Sets by prefix shingle and size band: (shingle, band, set_id, n, own, left).

    A band reaches from one power of two to the next; sets near its upper end are in the
    next one too, as partners may be. Copies share many prefix shingles, so of the tiles
    with the same sets only the one with the rarest shingle is kept, and none with one set.
    """
    low = F.floor(F.log2("n"))
    bands = F.when(100 * F.col("n") >= percent * F.pow(F.lit(2), low + 1), F.array(low, low + 1)).otherwise(F.array(low))
    rows = (sets.select("set_id", "n", "shared", bands.alias("bands"), F.posexplode("prefix").alias("place", "shingle"))
            .select("shingle", F.explode("bands").alias("band"), "set_id", F.col("n").cast("int").alias("n"),
                    (F.col("n") - F.col("shared")).cast("int").alias("own"), (F.col("shared") - F.col("place")).cast("int").alias("left")))
    members = (rows.groupBy("shingle", "band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("xor"))
               .filter("size > 1").groupBy("band", "size", "xor").agg(F.min("shingle").alias("shingle")))
    return rows.join(members.select("shingle", "band"), ["shingle", "band"])


def linked_sets(docs: DataFrame, counts: DataFrame, text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """(set_id, component) over the shingle sets of ``docs`` that link with another set.

    counts: (set_id, n), the size of each set.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = _dealt(docs, text_col, buckets).mapInArrow(
        _shared, "set_id long, shingle long")
    could_link = (held.groupBy("set_id").agg(F.collect_list("shingle").alias("held")).join(counts, "set_id")
                  .filter(100 * F.size("held") >= percent * F.col("n")).select("set_id", "n", "held"))
    sets = stored(_described(could_link, percent), "shingle-sets")
    tiles, tile = stored(_tiles(sets, percent), "tiles"), ["shingle", "band"]

    def near_sizes(x: str, y: str):
        return 100 * F.least(x, y) >= percent * F.greatest(x, y)

    hubs = tiles.groupBy(*tile).agg(F.min(F.struct("own", "set_id", "n")).alias("hub"))
    spokes = (tiles.join(hubs, tile).filter("set_id != hub.set_id").filter(near_sizes("n", "hub.n"))
              .select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")).distinct())
    parts = stored(connected_components(_compare(spokes, sets, percent)).withColumnRenamed("node", "set_id"), "components")

    placed = tiles.join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    main = (placed.groupBy(*tile, "component").count().groupBy(*tile)
            .agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
            .select(*tile, F.col("main.component").alias("main")))
    apart = stored(placed.join(main, tile), "tiles")
    # Where a pair's first common shingle stands, what is left of either set bounds the overlap.
    least = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    rest = (apart.filter("component != main").alias("x").join(apart.alias("y"), tile).filter("x.component != y.component")
            .filter(near_sizes("x.n", "y.n")).filter(F.least("x.left", "y.left") >= least)
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())
    links = _compare(rest, sets, percent)
    for x in ("a", "b"):
        links = links.join(parts.withColumnRenamed("set_id", x), x, "left").withColumn(x, F.coalesce("component", x)).drop("component")
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    everyone = parts.unionByName(joined.select(F.col("component").alias("set_id"), "component")).distinct()
    return (everyone.join(joined, "component", "left").select("set_id", F.coalesce("whole", "component").alias("component"))
            .groupBy("set_id").agg(F.min("component").alias("component")))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              percent: int = PERCENT) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    Two texts link when their sets' intersection is ``percent`` of the union or more;
    component_id is the smallest id that links reach. A null or blank text has an empty
    set, links with nothing and is its own component; so is a row with a null id. Rows
    that repeat stay, each with the same result. Other columns are ignored.
    """
    counts = stored(shingle_counts(docs, id_col, text_col), "shingle-counts")
    classes = counts.filter("set_id is not null").groupBy("set_id").agg(F.min("id").alias("first"), F.max("n_shingles").alias("n"))
    linked = linked_sets(docs, classes.select("set_id", "n"), text_col, percent)
    classes = classes.join(linked, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("set_id", "component_id")
    return counts.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and its near-duplicate component."""
    return near_duplicate_components(spark.read.parquet(table_path(root, "documents")))
