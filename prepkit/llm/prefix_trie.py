"""The trie of conversations that begin alike.

A node stands for one beginning: the first d turns, equal in role and text. Conversations are put in
the order of their turns and dealt out to shards in ranges, so a shard holds whole subtrees; only the
beginnings of its first and last conversation may go on in the neighbouring shards.

* Within a shard, bitmaps say which conversations have a given turn at a given position. From the root
  down, the bitmap of a node is intersected with those of the next position: each result is a child, its
  set bits are the members, and members without a further turn end at the node.
* Everything a node reports is a sum or minimum over shards, once each shard knows the conversation
  before its first and after its last one: a beginning that the conversation before already had is not
  counted as new, and one that the next conversation continues is not counted as a leaf. Only
  the few nodes that cross a shard border have to be added up.

Turns are compared by 128 hash bits of role and text; texts are read once and never shuffled. A
conversation's turns (20 bytes each) must fit into memory; the conversations of a node need not.

Defined results: a null role or text counts as empty; turns at equal positions are ordered by their
hashes; a row without a position adds no turn but makes its conversation known, even if it has none;
an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.session import save_table

BLOCK = 4096
NODE_SCHEMA = ("node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, shard int, block int, ends array<long>")
WORD = r"[^\x20\x09-\x0D]+"


def common_turns(a: list | None, b: list | None) -> int:
    """Length of the common beginning of two conversations, -1 if either does not exist."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def block_nodes(ids: list[int], turns: list[list[tuple]], before: list | None, after: list | None) -> list[dict]:
    """The nodes of some conversations, given in order, between two neighbours.

    A turn is (hash, hash, words). A node that a neighbour shares has a ``node`` fingerprint, and
    its figures are this block's share of the sums.
    """
    has_turn: dict[tuple, int] = {}
    has_length: dict[int, int] = {}
    for i, conversation in enumerate(turns):
        has_length[len(conversation)] = has_length.get(len(conversation), 0) | 1 << i
        for at in enumerate(conversation):
            has_turn[at] = has_turn.get(at, 0) | 1 << i
    seen, goes_on = common_turns(before, turns[0]), common_turns(turns[-1], after)
    nodes, waiting = [], [(None, 0, (1 << len(ids)) - 1, 0, b"")]
    while waiting:
        parent, depth, members, words, name = waiting.pop()
        ending = members & has_length.get(depth, 0)
        # Only the path of the first conversation can go on to the left, and that of the last to the right.
        left = depth <= seen and members & 1
        right = depth <= goes_on and members >> len(ids) - 1
        me = len(nodes)
        nodes.append({"node": name if left or right else None, "name": name, "up": parent, "depth": depth,
                      "n_convs": members.bit_count(), "n_children": 0, "n_leaves": 0,
                      "saved_tokens": members.bit_count() * words - (0 if left else words), "new": not left,
                      "ends": [ids[i] for i in set_bits(ending)]})
        left_over, childless = members & ~ending, ending == members
        while left_over:
            first = (left_over & -left_over).bit_length() - 1
            turn = turns[first][depth]
            child = left_over & has_turn[depth, turn]
            left_over &= ~child
            on_border = depth < seen and child & 1 or depth < goes_on and child >> len(ids) - 1
            name_below = hashlib.blake2b(name + repr(turn).encode(), digest_size=16).digest() if on_border else b""
            waiting.append((me, depth + 1, child, turn[2], name_below))
        nodes[me]["n_leaves"] = int(childless and not right)
    for node in reversed(nodes):
        node["conv_id"] = min([*node["ends"][:1], *([node["least"]] if "least" in node else [])])
        if node["up"] is not None:
            above = nodes[node["up"]]
            above["least"] = min(above.get("least", node["conv_id"]), node["conv_id"])
            above["n_children"] += node["new"]
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    for node in nodes:
        above = nodes[node["up"]] if node["up"] is not None else None
        inside = above is not None and above["node"] is None
        node["parent_conv_id"] = above["conv_id"] if inside else None
        node["parent"] = above["node"] if above is not None and not inside else None
    return nodes


def set_bits(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(batches, size: int):
    """Nodes of conversations that come by shard and in order, between two neighbours (side -1 and 1),
    from bitmaps of at most ``size`` conversations."""
    rows = ((shard, side, conv, [tuple(t.values()) for t in turns]) for batch in batches
            for shard, side, conv, turns in zip(*(c.to_pylist() for c in batch.columns)))
    for shard, members in groupby(rows, key=lambda row: row[0]):
        before, held, block = None, [], 0
        for _, side, conv, turns in members:
            if side < 0:
                before = turns
                continue
            if side > 0 or len(held) == size:
                yield node_batch(held, before, turns, shard, block)
                before, held, block = held[-1][1], [], block + 1
            if side == 0:
                held.append((conv, turns))
        if held:
            yield node_batch(held, before, None, shard, block)


def node_batch(held, before, after, shard, block):
    nodes = block_nodes([conv for conv, _ in held], [turns for _, turns in held], before, after)
    for node in nodes:
        node |= {"shard": shard, "block": block}
    names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    kinds = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays(
        [pa.array([node[name] for node in nodes], kinds[field.split()[1]])
         for name, field in zip(names, NODE_SCHEMA.split(", "))], names)


def ordered_turns(rows: DataFrame, id_col: str, position_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv, turns) with the hashes and word counts of each conversation's turns in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(position_col).alias("at"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit(1), text, F.lit(2), role).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    return rows.select(F.col(id_col).cast("long").alias("conv"), F.when(F.col(position_col).isNotNull(), turn).alias("turn")) \
        .groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns")) \
        .select("conv", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns"))


def shared_prefixes(rows: DataFrame, id_col: str = "conv_id", position_col: str = "turn", role_col: str = "role",
                    text_col: str = "text", block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """(nodes, end lists) of the trie of all conversations in ``rows``, one row per turn.

    A node is named by its depth and its smallest member, ``conv_id``. ``n_leaves`` and
    ``saved_tokens`` cover its subtree; the latter are the words that need not be processed again if
    each node's last turn is processed once for all members. End lists name the conversations that end at
    a node, in pieces: ``node`` is null for lists that are whole, and pieces of one node are in the
    order of shard and block.
    """
    turns = ordered_turns(rows, id_col, position_col, role_col, text_col)
    dealt = save_table(turns.repartitionByRange("turns", "conv").withColumn("shard", F.spark_partition_id()), "turns")
    in_order = Window.orderBy("shard")  # one row per shard
    borders = dealt.groupBy("shard").agg(F.min(F.struct("turns", "conv")).alias("first"),
                                         F.max(F.struct("turns", "conv")).alias("last"))
    around = borders.select("shard", F.lag("last").over(in_order).alias("before"),
                            F.lead("first").over(in_order).alias("after"))
    neighbours = around.select("shard", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("row")),
        F.struct(F.lit(1).alias("side"), F.col("after").alias("row")))).alias("near")) \
        .filter("near.row is not null").select("shard", "near.side", "near.row.conv", "near.row.turns")
    found = save_table(dealt.select("shard", F.lit(0).alias("side"), "conv", "turns").unionByName(neighbours)
                       .repartition("shard").sortWithinPartitions("shard", "side", "turns", "conv")
                       .mapInArrow(lambda batches: shard_nodes(batches, block), NODE_SCHEMA), "nodes")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    crossing = save_table(found.filter("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in sums)), "crossing")
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *sums, "ends"]
    whole, pieces = found.filter("node is null").select(*columns), crossing.withColumn("ends", F.lit(None).cast("array<long>"))
    above = crossing.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = whole.filter("parent is not null").unionByName(pieces.select(*columns)).join(above, "parent", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    nodes = whole.filter("parent is null").unionByName(below.select(*columns)).drop("parent")
    return nodes, found.select("node", "depth", "conv_id", "shard", "block", "ends")


def end_digests(end_lists: DataFrame) -> DataFrame:
    """(node, digest) of the joined ids of nodes whose end lists come in pieces. Pieces are read one
    after the other, so a list may be longer than memory."""
    def run(batches):
        rows = (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for node, pieces in groupby(rows, key=lambda pair: pair[0]):
            digest, comma = hashlib.sha256(), ""
            for _, ids in pieces:
                digest.update((comma + ",".join(map(str, ids))).encode())
                comma = ","
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])],
                                             ["node", "digest"])

    return end_lists.filter(F.col("node").isNotNull() & (F.size("ends") > 0)).repartition("node") \
        .sortWithinPartitions("node", "shard", "block").select("node", "ends").mapInArrow(run, "node binary, digest string")


def joined_digest(ids: Column) -> Column:
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def prefix_report(rows: DataFrame, **options) -> DataFrame:
    """Every node of the trie, with a checksum of the ids of the conversations that end there."""
    nodes, end_lists = shared_prefixes(rows, **options)
    crossing = nodes.filter("node is not null").join(end_digests(end_lists), "node", "left") \
        .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)))
    figures = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
               "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.filter("node is null").withColumn("ends_sha256", joined_digest(F.col("ends"))).select(*figures) \
        .unionByName(crossing.select(*figures))
