"""The trie of conversation prefixes: every distinct sequence of first turns is a node.

A conversation's path is a binary string with one fixed-width entry a turn, so that sorting paths puts
those with common first turns side by side. Each task holds one range of the sorted distinct
paths. It links neighbours by the number of turns they share and joins them by union-find, most
shared turns first; where two sets of paths join, the trie branches. The nodes on a range's first and
last path may go on in other ranges. A task gives them as partial sums, and one pass over these few
rows in order merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlerate.sinks.files import stage_table

#: Bytes of a path's entry: a digest of the turn's role and text (16), then the text's length (8).
WIDTH = 24
#: Conversations whose ids may stand in one row while they are digested.
IDS_AT_ONCE = 100_000
NO_ENDS = hashlib.sha256().hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Nodes on a range's edge have a number and their last turn's entry; nodes below those have the number as ``above``.
PART = f"{NODE}, part int, number long, above long, entry binary"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """conv_id and turns, the roles and texts of its rows in the order of turn, those without one first.

    NULL roles and texts are empty. Rows of one turn are ordered by role, then text; repeated rows all
    stay. Rows without a conv_id are left out.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return grouped.select("conv_id", F.transform("rows", lambda r: F.struct(r.role.alias("role"), r.text.alias("text"))).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``conversations`` has conv_id, each once, and turns, an array of role and text; without turns, or with NULL, a
    conversation ends at the root. Columns: conv_id, the smallest of the conversations that begin with the
    sequence; depth, its number of turns; parent_conv_id, the conv_id of the sequence one turn shorter;
    n_convs; n_children; n_leaves, the childless nodes below or at it; saved_tokens, what sharing the
    turns below or at it saves, in characters; ends_sha256, the digest of the ids, ascending and joined by
    commas, of the conversations that end there. Without conversations there are no rows.
    """
    role, text = "coalesce(t.role, '')", "coalesce(t.text, '')"
    entry = f"md5(cast(concat(length({role}), ':', {role}, {text}) as binary)) || lpad(hex(length({text})), 16, '0')"
    path = F.expr(f"unhex(array_join(transform(coalesce(turns, array()), t -> {entry}), ''))")
    convs = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path"))
    # A row holds the ids of one block of numbers, so that no row grows with the conversations that are alike.
    convs = convs.groupBy("path", F.expr(f"conv_id div {IDS_AT_ONCE} - cast(conv_id < 0 as int)").alias("block"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    paths = convs.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))
    ranges = paths.select("path", "n_convs", "conv_id", "ids", "block").repartitionByRange("path").sortWithinPartitions("path", "block", "conv_id")
    nodes = stage_table(ranges.mapInArrow(_range_nodes, PART), "trie-ranges")
    edges = nodes.where("number is not null").repartition(1).sortWithinPartitions("part", "number")
    merged = stage_table(edges.mapInArrow(_merge_ranges, PART), "trie-edges")
    columns = [c.split()[0] for c in NODE.split(", ")]
    below = nodes.where("above is not null").drop("parent_conv_id", "number")
    numbered = merged.where("number is not null").select("part", F.col("number").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("number is null and above is null").select(columns)
    return inner.unionByName(below.join(numbered, ["part", "above"]).select(columns)).unionByName(merged.where("number is null").select(columns))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * WIDTH : middle * WIDTH] == b[low * WIDTH : middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def _join_paths(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The trie of sorted distinct paths: each node's depth, a path through it, its parent, and the node it is the same as.

    The first nodes are the paths' ends, in their order. The root's parent is -1.
    """
    depth, origin = [len(p) // WIDTH for p in paths], list(range(len(paths)))
    parent, same = [-1] * len(paths), list(range(len(paths)))
    leader, top = list(range(len(paths))), list(range(len(paths)))  # of a set of paths; top is where they meet

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = leader[leader[k]]
            k = leader[k]
        return k

    def climb(node: int, to: int) -> int:
        while depth[node] > to:
            parent[node] = len(depth)
            depth.append(depth[node] - 1)
            origin.append(origin[node])
            parent.append(-1)
            same.append(len(same))
            node = parent[node]
        return node

    shared = [_shared_turns(a, b) for a, b in zip(paths, paths[1:])]
    for k in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
        a, b = find(k), find(k + 1)
        top[a], other = climb(top[a], shared[k]), climb(top[b], shared[k])
        same[other], leader[b] = top[a], a
    climb(top[find(0)], 0)
    same = np.array(same)
    while (same[same] != same).any():
        same = same[same]
    parent = np.array(parent)
    return np.array(depth), np.array(origin), np.where(parent < 0, -1, same[parent]), same


def _last_turn(path: bytes, depth: int) -> bytes:
    return path[(depth - 1) * WIDTH : depth * WIDTH] if depth else b""


def _length(entry: bytes) -> int:
    return int.from_bytes(entry[-8:], "big")


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted paths; those on its first and last path as partial sums."""
    paths, counts, lows, digests = [], [], [], []
    for batch in batches:
        for path, n, low, ids in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if paths and paths[-1] == path:  # the next block of its conversations
                counts[-1] += n
                digests[-1].update(b"," + ids.encode())
            else:
                paths.append(path)
                counts.append(n)
                lows.append(low)
                digests.append(hashlib.sha256(ids.encode()))
    if not paths:
        return
    depth, origin, parent, same = _join_paths(paths)
    ends = same[: len(paths)]
    n_convs, n_children, n_leaves, saved = np.zeros((4, len(depth)), np.int64)
    conv_id = np.full(len(depth), np.iinfo(np.int64).max)
    n_convs[ends], conv_id[ends] = counts, lows
    number = np.full(len(depth), -1)
    edge = 0
    for node in (ends[0], ends[-1]):
        way = []
        while node >= 0 and number[node] < 0:
            way.append(node)
            node = parent[node]
        number[way[::-1]] = np.arange(edge, edge + len(way))
        edge += len(way)
    nodes = np.flatnonzero(same == np.arange(len(same)))
    nodes = nodes[np.argsort(-depth[nodes], kind="stable")]
    length = np.zeros(len(depth), np.int64)
    length[nodes] = [_length(_last_turn(paths[origin[k]], depth[k])) for k in nodes]
    for level in np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1):
        whole = level[number[level] < 0]
        n_leaves[whole] += n_children[whole] == 0
        saved[whole] += (n_convs[whole] - 1) * length[whole]
        for sums, more in ((n_children, np.ones(len(whole), np.int64)), (n_leaves, n_leaves[whole]), (saved, saved[whole])):
            np.add.at(sums, parent[whole], more)
        if depth[level[0]]:
            np.add.at(n_convs, parent[level], n_convs[level])
            np.minimum.at(conv_id, parent[level], conv_id[level])
    digest = dict(zip(ends.tolist(), (d.hexdigest() for d in digests)))
    part = TaskContext.get().partitionId()
    for some in np.array_split(nodes, len(nodes) // 50_000 + 1):
        on_edge = number[some] >= 0
        below_edge = ~on_edge & (number[parent[some]] >= 0)
        yield _rows(
            [
                conv_id[some],
                depth[some],
                pa.array(conv_id[parent[some]], mask=on_edge | below_edge),
                n_convs[some],
                n_children[some],
                n_leaves[some],
                saved[some],
                [digest.get(k, None if e else NO_ENDS) for k, e in zip(some.tolist(), on_edge)],
                np.full(len(some), part),
                pa.array(number[some], mask=~on_edge),
                pa.array(number[parent[some]], mask=~below_edge),
                [_last_turn(paths[origin[k]], depth[k]) if e else None for k, e in zip(some, on_edge)],
            ]
        )


_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _rows(columns: list) -> pa.RecordBatch:
    fields = [c.split() for c in PART.split(", ")]
    arrays = [pa.array(c).cast(_TYPES[kind]) if not isinstance(c, list) else pa.array(c, _TYPES[kind]) for c, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


@dataclass
class _Node:
    """A node on the way to the path that was read last."""

    entry: bytes
    depth: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str | None = None
    parts: list[tuple[int, int]] = field(default_factory=list)
    below: list[tuple] = field(default_factory=list)


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the partial ones of all ranges in order, and the conv_id of each partial one's node."""
    way: list[_Node] = []
    done: list[tuple] = []

    def leave(depth: int) -> None:
        """Ends the nodes from this depth on; a node's row needs its parent's conv_id, so the parent gives it out."""
        while len(way) > depth:
            node = way.pop()
            node.n_leaves += node.n_children == 0
            node.saved += (node.n_convs - 1) * _length(node.entry) if node.depth else 0
            row = (node.n_convs, node.n_children, node.n_leaves, node.saved, node.ends or NO_ENDS, None, None, None, None)
            done.extend((conv_id, depth, node.conv_id, *rest) for conv_id, depth, rest in node.below)
            done.extend((node.conv_id, *[None] * 7, part, number, None, None) for part, number in node.parts)
            if way:
                way[-1].n_children += 1
                way[-1].n_leaves += node.n_leaves
                way[-1].saved += node.saved
                way[-1].below.append((node.conv_id, node.depth, row))
            else:
                done.append((node.conv_id, node.depth, None, *row))

    for batch in batches:
        for r in batch.to_pylist():
            depth = r["depth"]
            if depth >= len(way) or way[depth].entry != r["entry"]:
                leave(depth)
                way.append(_Node(r["entry"], depth, r["conv_id"]))
            node = way[depth]
            node.conv_id = min(node.conv_id, r["conv_id"])
            node.n_convs += r["n_convs"]
            node.n_children += r["n_children"]
            node.n_leaves += r["n_leaves"]
            node.saved += r["saved_tokens"]
            node.ends = node.ends or r["ends_sha256"]
            node.parts.append((r["part"], r["number"]))
        if done:
            yield _rows([list(c) for c in zip(*done)])
            done.clear()
    leave(0)
    if done:
        yield _rows([list(c) for c in zip(*done)])
