"""Shared beginnings of conversations, as a trie of turns.

Each conversation becomes the path of its turns' digests. Paths are range-partitioned, so that those
with one beginning lie together, and each task cuts its sorted rows into shards. A shard numbers its turns and
puts the paths into a ternary search tree, medians first, which keeps the tree balanced. One
backward pass over the nodes adds up members, leaves and savings.

Only the beginnings of a shard's first and last path can go on in other shards. These boundary nodes
are handed on as two paths with the sums so far and go through the same steps again, until one shard holds what is left.
A beginning that very many conversations share, or very many copies of one conversation, is
therefore a few rows per shard and never one task's work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.llm.tables import saved
from faresight.operators.joins import join_small

SHARD_TURNS = 100_000
"""Turns of a shard, beyond which it ends; it has at least SHARD_PATHS paths."""
SHARD_PATHS = 16
LAST_PATHS = 2_000
"""So many paths are finished in one shard."""

NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, key binary, parent_key binary"
SUMS = "array<struct<members:long,first:long,children:long,leaves:long,saved:long>>"
SHARD_ROW = f"{NODE}, path array<binary>, chars array<int>, sums {SUMS}, ends string, ends_from long"


class TurnTree:
    """Ternary search tree of turn numbers: low and high lead to other turns at the same place, down to the next place."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.chars, self.depth = [-1], [0], [0]

    def _new(self, turn: int, parent: int, chars: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent), (self.chars, chars), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], chars: list[int]) -> list[int]:
        """The nodes of a path from the root, new ones added. A node's number is greater than its parent's."""
        nodes = [0]
        for turn, size in zip(turns, chars, strict=True):
            parent, links, at = nodes[-1], self.down, nodes[-1]
            while links[at]:
                at = links[at]
                if self.turn[at] == turn:
                    break
                links = self.low if turn < self.turn[at] else self.high
            else:
                links[at] = self._new(turn, parent, size)
                at = links[at]
            nodes.append(at)
        return nodes


def medians_first(size: int) -> Iterator[int]:
    """Places of a sorted list, the middle one first, then those of both halves."""
    spans = [(0, size)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def _shard_rows(rows: pa.Table, last: bool) -> list[dict]:
    """Finished nodes of a shard, and unless it is the last one, its boundary paths and the conversations that end on them."""
    coded = pa.compute.dictionary_encode(rows["path"].combine_chunks().flatten())
    ids, turns = coded.dictionary.to_pylist(), coded.indices.to_pylist()
    convs, chars, sums = rows["conv"].to_pylist(), rows["chars"].to_pylist(), rows["sums"].to_pylist()
    ends = [0]
    for sizes in chars:
        ends.append(ends[-1] + len(sizes))

    tree, where = TurnTree(), {}
    for k in medians_first(len(convs)):
        nodes = tree.insert(turns[ends[k] : ends[k + 1]], chars[k])
        if sums[k] is not None or k in (0, len(convs) - 1):
            where[k] = nodes
        if sums[k] is None:
            where.setdefault(-nodes[-1] - 1, []).append(convs[k])
    size = len(tree.turn)
    members, first, children, leaves, spared = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size

    def add(at: int, more: int, smallest: int | None, sons: int, tips: int, chars_saved: int) -> None:
        members[at] += more
        if smallest is not None and (first[at] is None or smallest < first[at]):
            first[at] = smallest
        children[at] += sons
        leaves[at] += tips
        spared[at] += chars_saved

    ended = {-k - 1: sorted(found) for k, found in where.items() if k < 0}
    for at, found in ended.items():
        add(at, len(found), found[0], 0, 0, 0)
    for k, path in enumerate(sums):
        for at, s in zip(where[k], path, strict=True) if path is not None else ():
            add(at, s["members"], s["first"], s["children"], s["leaves"], s["saved"])

    edges = [] if last else [where[0], where[len(convs) - 1]]
    unfinished = {at for path in edges for at in path}
    for at in range(size - 1, -1, -1):
        if at not in unfinished:
            leaves[at] += children[at] == 0
            spared[at] += (members[at] - 1) * tree.chars[at]
            if at:
                add(tree.parent[at], members[at], first[at], 1, leaves[at], spared[at])

    keys = [b""] * size
    for at in range(1, size):
        keys[at] = hashlib.blake2b(keys[tree.parent[at]] + ids[tree.turn[at]], digest_size=16).digest()
    out = []
    for at in range(size):
        if at not in unfinished:
            up = tree.parent[at]
            known = at and up not in unfinished
            out.append({"depth": tree.depth[at], "conv_id": first[at], "parent_conv_id": first[up] if known else None, "parent_key": keys[up] if at and not known else None, "key": keys[at],
                        "n_convs": members[at], "n_children": children[at], "n_leaves": leaves[at], "saved_tokens": spared[at],
                        "ends_sha256": hashlib.sha256(",".join(map(str, ended[at])).encode()).hexdigest() if at in ended else None})
        elif at in ended:
            out.append({"key": keys[at], "ends": ",".join(map(str, ended[at])), "ends_from": ended[at][0]})
    told = set()
    for path in edges:
        nothing = {"members": 0, "first": None, "children": 0, "leaves": 0, "saved": 0}
        out.append({"path": [ids[tree.turn[at]] for at in path[1:]], "chars": [tree.chars[at] for at in path[1:]], "sums": [
            nothing if at in told else {"members": members[at], "first": first[at], "children": children[at], "leaves": leaves[at], "saved": spared[at]} for at in path]})
        told.update(path)
    return out


def _shards(paths: DataFrame, last: bool) -> DataFrame:
    """Nodes, boundary paths and ends of every shard of the sorted paths."""
    schema = StructType.fromDDL(SHARD_ROW)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, held, turns, count = to_arrow_schema(schema), [], 0, 0
        for batch in batches:
            at = 0
            for k, size in enumerate(pa.compute.list_value_length(batch.column("path")).to_pylist()):
                turns, count = turns + size, count + 1
                if not last and turns >= SHARD_TURNS and count >= SHARD_PATHS:
                    yield from _batches([*held, batch.slice(at, k + 1 - at)], last, arrow)
                    held, turns, count, at = [], 0, 0, k + 1
            if at < batch.num_rows:
                held.append(batch.slice(at))
        if held:
            yield from _batches(held, last, arrow)

    return paths.mapInArrow(cut, schema)


def _batches(held: list[pa.RecordBatch], last: bool, schema: pa.Schema) -> list[pa.RecordBatch]:
    return pa.Table.from_pylist(_shard_rows(pa.Table.from_batches(held), last), schema).to_batches(max_chunksize=10_000)


def _ends_digests(ends: DataFrame) -> DataFrame:
    """Digest of the conversations that end on each boundary node, read in order piece by piece."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], ["key", "own_ends"])

        for batch in batches:
            for own, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if running is None or own != key:
                    if running is not None:
                        yield result()
                    key, running = own, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(text.encode())
        if running is not None:
            yield result()

    ordered = ends.repartition("key").sortWithinPartitions("key", "ends_from")
    return ordered.select("key", "ends").mapInArrow(digest, "key binary, own_ends string")


def turn_paths(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation: conv, and for its turns in order path (a digest of role and text) and chars (code points of the text)."""
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col(f"`{conv}`").cast("long").alias("conv"), F.struct(
        F.col(f"`{turn}`").alias("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("start"), digest.alias("digest"), F.char_length(text).alias("chars")).alias("t"))
    held = rows.where(F.col("conv").isNotNull()).groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return held.select("conv", F.col("t.digest").alias("path"), F.col("t.chars").alias("chars"))


def prefix_trie(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", members: DataFrame | None = None) -> DataFrame:
    """Per different beginning of conversations (the empty one included), a node of the trie:

    conv_id (the smallest that begins so), depth (turns), parent_conv_id, n_convs, n_children, n_leaves (childless nodes
    below, or itself), saved_tokens (characters of text that need no second pass when the beginning and all below it are
    computed once) and ends_sha256 (of the comma-joined ids of the conversations that end here).

    Turns go by number, null first; equal numbers by role, then text. A null role or text is empty; repeated rows are turns of their
    own; rows without a conversation are left out. members may name further conversations, by conv, which have no turns.
    An empty table gives no nodes. A task holds about 30 bytes for each turn of one conversation, never its texts.
    """
    paths = turn_paths(turns, conv, turn, role, text)
    if members is not None:
        named = members.select(F.col(f"`{conv}`").cast("long").alias("conv")).where("conv is not null").distinct()
        none = F.array().cast("array<binary>"), F.array().cast("array<int>")
        paths = named.join(paths, "conv", "full").select("conv", F.coalesce("path", none[0]).alias("path"), F.coalesce("chars", none[1]).alias("chars"))
    paths = saved(paths.withColumn("sums", F.lit(None).cast(SUMS)), "turn-paths")

    rounds, left = [], paths.count()
    while left:
        last = left <= LAST_PATHS
        if last:
            ranged = paths.coalesce(1)
        else:
            ranged = paths.repartitionByRange(*([-(-left // LAST_PATHS)] if rounds else []), "path", "conv")
        found = saved(_shards(ranged.sortWithinPartitions("path", "conv"), last), "trie-shards")
        rounds.append(found)
        paths = found.where("path is not null").select(F.lit(None).cast("long").alias("conv"), "path", "chars", "sums")
        left = 0 if last else paths.count()

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    no_end = F.lit(hashlib.sha256(b"").hexdigest())
    if not rounds:
        return _shards(paths, True).select(columns)
    nodes = [found.where("depth is not null").select(*columns, "key", "parent_key") for found in rounds]
    result = nodes[0].withColumn("ends_sha256", F.coalesce("ends_sha256", no_end))
    if len(rounds) > 1:
        later = nodes[1]
        for more in nodes[2:]:
            later = later.unionByName(more)
        ends = _ends_digests(rounds[0].where("ends is not null"))
        later = saved(later.drop("ends_sha256").join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("own_ends", no_end)).drop("own_ends"), "boundary-nodes")
        parents = later.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("later_parent"))
        result = join_small(result.unionByName(later), parents, "parent_key", "left", materialize=False)
        result = result.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "later_parent"))
    return result.select(columns)
