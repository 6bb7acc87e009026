"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

The documents and their distinct n-grams form a sparse 0/1 matrix, and the overlaps of all
pairs are its product with its own transpose. That product is formed column by column, and
only where it can matter:

* Rows with equal sets are one class; one row of each class takes part.
* The n-grams are put in one order, rare ones first. If two rows of a and b n-grams link,
  they share at least m = ceil(t (a + b) / (1 + t)), so their first common n-gram stands at a
  place of at most a - m and b - m. Each row keeps just the columns up to the largest such
  place, and a pair whose sizes and places break a bound is dropped.
* Each row has a short sketch of its set, the parities of its n-grams by hash. Two sketches never
  differ in more bits than the sets do in n-grams, so pairs whose sketches differ in more than a
  link allows are dropped too. The second pass below has the first bits at hand in the columns, so
  that unlinked variants of one text do not become rows.
* What remains is completed to the full overlap count from both whole sets.

Pairs already known to be connected through others need no count. So a first pass links each
row with a few others per column, and a second takes every pair still in different components.
The first pass favours the rows in which a column stands earliest. They have the fewest rare
n-grams, so among changed copies of one text they are the closest to it, and to all the others. Nothing is capped: a group of thousands of near copies costs few pairs, and no
link between components is lost. The order only affects speed; any order gives the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.graph import components
from faresight.llm.tables import saved, texts_of
from faresight.llm.words import mix, pieces, split_words
from faresight.operators.joins import join_small

N = 5
PERCENT = 80
FREQUENT = 1_000_000
"""Most frequent n-grams whose counts are sent to all tasks, to be looked at last (16 bytes each)."""

TEXT_BYTES = 1 << 19
"""Text whose n-grams are worked out at a time, so that a worker's arrays stay small."""

NEAR = 2
"""In the first pass, a row is paired with this many rows before it in a column, and with as many at the column's head."""


PARITIES = ["parity0", "parity1", "parity2", "parity3"]
"""A sketch of 256 bits for each set, as four numbers."""


def ngram_sets(texts: pa.Array, n: int = N) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts, by text and then by hash, and where each text's begin.

    A text of fewer than n words has its whole sequence as its only n-gram, one without words none.
    """
    words = split_words(texts)
    first, counts = words.first, words.counts
    factor = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(n)]
    text = words.text_of_word
    total = len(words.hash)
    if total >= n:
        grams = sum((words.hash[k : total - n + 1 + k] * factor[k] for k in range(n)), np.uint64(0))
        inside = text[: total - n + 1] == text[n - 1 :]
        grams, text = mix(grams[inside]), text[: total - n + 1][inside]
    else:
        grams, text = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = [sum((int(h) * int(f) for h, f in zip(words.hash[first[i] : first[i + 1]], factor, strict=False)), int(counts[i])) for i in short]
        grams = np.concatenate([grams, mix(np.array([x % (1 << 64) for x in whole], np.uint64))])
        text = np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(counts) + 1))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def frequent_ngrams(docs: DataFrame, n: int = N, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """N-grams found in many documents, in order, with their counts: at most `most`, the most frequent ones.

    Each task counts over all its texts and passes on what occurs twice among a batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(np.concatenate([ngram_sets(x.column("text"), n)[0] for x in pieces(batch, "text", TEXT_BYTES)] or [np.zeros(0, np.uint64)]))
            start = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
            times = np.diff(np.append(start, len(found)))
            keep = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[start[keep]].view(np.int64)), pa.array(times[keep].astype(np.int64))], ["gram", "times"])

    counts = docs.select("text").mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")).where("times >= 8")
    counts = saved(counts, "frequent-ngrams")
    sizes = counts.groupBy(F.floor(F.log2("times") * 4).alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, None
    for row in sizes:  # one row per step of frequency
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    top = counts.where(F.floor(F.log2("times") * 4) >= least).toPandas()
    grams, times = top["gram"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64)
    order = np.argsort(grams)
    return grams[order], times[order]


def parity_sketches(grams: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For every set, as many bits as it has n-grams, rounded up to a power of two of at least 64: how many hash to each bit, odd or even."""
    size = np.diff(first)
    bits = 64 << np.ceil(np.log2(np.maximum(size, 64) / 64)).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(bits)])
    place = np.repeat(begin[:-1], size) + (mix(grams) & np.repeat(bits - 1, size).astype(np.uint64)).astype(np.int64)
    data = np.packbits(np.bincount(place, minlength=begin[-1]) & 1, bitorder="little").tobytes()
    return [data[a // 8 : b // 8] for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]


def short_sketches(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sketches of 256 bits for every set, as rows of four numbers."""
    sets = len(first) - 1
    place = np.repeat(np.arange(sets) * 256, np.diff(first)) + (mix(grams) & np.uint64(255)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=sets * 256) & 1, bitorder="little").view(np.int64).reshape(sets, 4)


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ; the longer one is folded to the length of the other first."""
    if len(a) < len(b):
        a, b = b, a
    folded = int.from_bytes(b, "little")
    for k in range(0, len(a), len(b)):
        folded ^= int.from_bytes(a[k : k + len(b)], "little")
    return folded.bit_count()


def signatures(docs: DataFrame, n: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """For every document the size of its set, a 128-bit hash of it, its sketch, and its first columns in the common order."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, times = shared.value
        for batch in batches:
            for piece in pieces(batch, "text", TEXT_BYTES):
                grams, first = ngram_sets(piece.column("text"), n)
                size = np.diff(first)
                text = np.repeat(np.arange(len(size)), size)
                rank = np.zeros(len(grams), np.int64)
                if len(often):
                    at = np.minimum(np.searchsorted(often, grams), len(often) - 1)
                    rank = np.where(often[at] == grams, times[at], 0)
                order = np.lexsort((grams, rank, text)) if rank.any() else np.arange(len(grams))
                place = np.arange(len(grams)) - np.repeat(first[:-1], size)
                keep = place <= np.repeat(size - -(-size * percent // 100), size)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(seed)))]) for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(size), *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                     pa.array(parity_sketches(grams, first), pa.binary()), *map(pa.array, short_sketches(grams, first).T.copy()), _lists(grams[order][keep].view(np.int64), np.searchsorted(text[keep], np.arange(len(size) + 1)))],
                    ["id", "n", "hash1", "hash2", "sketch", *PARITIES, "columns"])

    return docs.mapInArrow(sign, "id long, n long, hash1 long, hash2 long, sketch binary, " + "".join(f"{p} long, " for p in PARITIES) + "columns array<long>")


def _column_pairs(columns: DataFrame, percent: int, near: int | None) -> DataFrame:
    """Pairs of rows (x, y) that meet in a column within the bounds and in different components.

    columns: gram, n, place, id, component, main and the parities (all 0 if unknown). near: each row is paired with this many rows just
    before it in its column and with as many at the column's head. None: every row outside the column's largest component (main is 0) is
    paired with all rows; pairs within that component need no look. Columns arrive sorted, so a
    task holds a few rows, or those outside the largest component, and never a whole column.
    """

    def pairs_of(rows: np.ndarray, held: int) -> Iterator[np.ndarray]:
        gram, size, place, row, component, main, *parities = rows

        def valid(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            least = -(-percent * (size[x] + size[y]) // (100 + percent))
            good = (gram[x] == gram[y]) & (component[x] != component[y])
            good &= (place[x] <= size[x] - least) & (place[y] <= size[y] - least)
            x, y, least = x[good], y[good], least[good]
            good = sum(np.bitwise_count((p[x] ^ p[y]).view(np.uint64)).astype(np.int64) for p in parities) <= size[x] + size[y] - 2 * least
            x, y = row[x][good], row[y][good]
            return np.stack([np.minimum(x, y), np.maximum(x, y)])

        total = len(gram)
        if near:
            head = np.searchsorted(gram, gram)
            for k in range(near):
                y = np.arange(max(k + 1, held), total)
                yield valid(y - k - 1, y)
                yield valid(np.minimum(head[y] + k, y), y)
            return
        end = np.searchsorted(gram, gram, "right")
        for x in np.flatnonzero(main == 0):
            y = np.arange(max(x + 1, held), end[x])
            yield valid(np.full(len(y), x), y)

    def unique(pairs: list[np.ndarray]) -> np.ndarray:
        every = np.concatenate([np.zeros((2, 0), np.int64), *pairs], 1)
        every = every[:, np.lexsort(every)]
        new = np.ones(every.shape[1], bool)
        new[1:] = (every[:, 1:] != every[:, :-1]).any(0)
        return every[:, new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((6 + len(PARITIES), 0), np.int64)
        found: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            if not len(batch):
                continue
            rows = np.concatenate([before, np.stack([c.to_numpy() for c in batch.columns])], 1)
            for pairs in pairs_of(rows, before.shape[1]):
                found.append(pairs)
                waiting += pairs.shape[1] + 1
                if waiting > 1_000_000:
                    found = [unique(found)]
                    waiting = found[0].shape[1]
                    if waiting > 500_000:
                        yield pa.RecordBatch.from_arrays([pa.array(k) for k in found[0]], ["x", "y"])
                        found, waiting = [], 0
            last = rows[:, rows[0] == rows[0, -1]]
            at = np.arange(last.shape[1])
            before = last[:, (at < near) | (at >= len(at) - near)] if near else last[:, last[5] == 0]
        yield pa.RecordBatch.from_arrays([pa.array(k) for k in unique(found)], ["x", "y"])

    ordered = columns.select("gram", "n", "place", "id", "component", "main", *PARITIES).repartition("gram").sortWithinPartitions("gram", "main", "place", "n", "id")
    return ordered.mapInArrow(run, "x long, y long").distinct()


def _unsettled(columns: DataFrame, linked: DataFrame) -> DataFrame:
    """Columns whose rows lie in several components, each row marked if in the column's largest."""
    placed = join_small(columns, linked.withColumnRenamed("x", "id"), "id", "left", materialize=False)
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("gram", "component").count()
    largest = sizes.groupBy("gram").agg(F.max(F.struct("count", "component")).alias("top"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return placed.join(largest, "gram").withColumn("main", (F.col("component") == F.col("top.component")).cast("long"))


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches allow a link. sketches: id, n, sketch."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("n1").to_numpy() + batch.column("n2").to_numpy()
            most = total - 2 * -(-percent * total // (100 + percent))
            bits = [differing_bits(a, b) for a, b in zip(batch.column("s1").to_pylist(), batch.column("s2").to_pylist(), strict=True)]
            yield batch.select(["x", "y"]).filter(pa.array(np.array(bits, np.int64) <= most))

    both = pairs.join(sketches.toDF("x", "n1", "s1"), "x").join(sketches.toDF("y", "n2", "s2"), "y")
    return both.mapInArrow(compare, "x long, y long").distinct()


def _links(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs (x, y) whose whole sets overlap enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", TEXT_BYTES):
                grams, first = ngram_sets(piece.column("text"), n)
                yield pa.RecordBatch.from_arrays([piece.column("id"), _lists(grams.view(np.int64), first)], ["id", "grams"])

    pairs = saved(pairs, "pairs")
    rows = pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    found = saved(join_small(docs, rows, "id").mapInArrow(sets, "id long, grams array<long>"), "ngrams")
    both = pairs.join(found.toDF("x", "a"), "x").join(found.toDF("y", "b"), "y")
    counted = both.select("x", "y", (F.size("a") + F.size("b")).alias("total"), F.size(F.array_intersect("a", "b")).alias("overlap"))
    return counted.where(f"100 * overlap >= {percent} * (total - overlap)").select("x", "y")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = N, percent: int = PERCENT) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least percent / 100.

    Words are runs of characters other than white space, with A-Z lower-cased. Returns for
    every row of docs: id, n_shingles (size of its set of distinct n-grams) and component_id,
    the smallest id it is linked with directly or through others, itself included.

    A null text, or one without words, has no n-grams and links with nothing. Rows that share an
    id count as one document. Rows without an id are returned unlinked, with a null component.
    An empty table gives an empty result; other columns are ignored.
    """
    docs = texts_of(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    signed = signatures(docs, n, percent, frequent_ngrams(docs, n)).withColumn("row", F.monotonically_increasing_id())
    signed = saved(signed, "signatures")
    key = ["n", "hash1", "hash2"]
    known = signed.where("n > 0 and id is not null")
    classes = saved(known.groupBy(*key).agg(F.min(F.struct("id", "row")).alias("first")).select(*key, "first.id", "first.row"), "classes")

    rows = join_small(known.select("row", "id", "n", "columns"), classes.select("row"), "row", materialize=False)
    cells = rows.select("id", F.col("n").cast("int"), F.posexplode("columns").alias("place", "gram"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("gram"))
    columns = saved(cells.withColumn("rows", shared).where("rows > 1").select("gram", F.col("n").cast("long"), F.col("place").cast("long"), "id"), "columns")

    sketches = join_small(known.select("row", "id", "n", "sketch"), classes.select("row"), "row", materialize=False).drop("row")
    parities = join_small(known.select("row", "id", *PARITIES), classes.select("row"), "row", materialize=False).drop("row")
    links = saved(_links(_possible(_column_pairs(columns.withColumns({"component": F.col("id"), **{c: F.lit(0).cast("long") for c in ("main", *PARITIES)}}), percent, NEAR), sketches, percent), docs, n, percent), "near-links")
    linked = saved(components(links), "components")
    later = saved(_links(_possible(_column_pairs(_unsettled(columns, linked).join(parities, "id"), percent, None), sketches, percent), docs, n, percent), "far-links")
    # a document whose rows have different texts belongs to several classes
    own = known.select("id", *key).distinct().join(classes.select(*key, F.col("id").alias("first")), key).where("id != first").select(F.col("id").alias("x"), F.col("first").alias("y"))
    every = components(linked.select("x", F.col("component").alias("y")).unionByName(later).unionByName(own))
    return signed.select("id", "n").join(every.withColumnRenamed("x", "id"), "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
