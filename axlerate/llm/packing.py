"""Best-fit packing of tokenized documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, which has at most as many entries
as a sequence has tokens. Pieces then take the planned places by their rank among the
pieces of their length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from axlerate.llm.word_encoder import word_encoder
from axlerate.llm.worker_cache import give_back
from axlerate.sinks.files import stage_table


class Slot(NamedTuple):
    """Places for pieces of one length: ``each`` in a row, from ``offset``, in consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    each: int
    offset: int


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, spaces: bool = False) -> DataFrame:
    """The token ids of every text with ``end_id`` after them, cut where they exceed ``capacity``.

    Columns: doc_id, piece (from 0), start (ids before it), length, ids (four little-endian
    bytes each). A NULL or empty text gives one piece that holds only the end id. Repeated
    rows give repeated pieces; other columns of ``docs`` are not read. The tokenizer's file
    must be on every machine. ``spaces`` says whether its tokens include white space.
    """
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path, spaces).encode
        for batch in batches:
            of, number, ids, held = [], [], [], 0
            for row, text in enumerate(batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    of.append(row)
                    number.append(k)
                    ids.append(tokens[at : at + 4 * capacity])
                held += len(tokens)
                if held > 16_000_000 or row == batch.num_rows - 1:
                    length = pa.array([len(x) // 4 for x in ids], pa.int64())
                    start = pa.array([k * capacity for k in number], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(of)), pa.array(number, pa.int32()), start, length, pa.array(ids, pa.binary())],
                        ["doc_id", "piece", "start", "length", "ids"],
                    )
                    of, number, ids, held = [], [], [], 0
        give_back()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[Slot]:
    """Best fit over counts, longest pieces first: each takes the fullest sequence with room for it.

    Sequences with the same free space are planned together, so the work and the number of
    slots follow ``capacity``, not the number of pieces.
    """
    slots: list[Slot] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free space -> runs of sequences (first, how many)
    free_spaces: list[int] = []
    made = 0

    def put(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in room:
                bisect.insort(free_spaces, free)
                room[free] = []
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(free_spaces, length)
            if at < len(free_spaces):
                free = free_spaces[at]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], free_spaces[at]
            else:
                free, first, n = capacity, made, -(-left // (capacity // length))
                made += n
            each = free // length
            full = min(n, left // each)
            if full:
                slots.append(Slot(length, rank, first, each, capacity - free))
                put(free - each * length, first, full)
                rank, left, first, n = rank + full * each, left - full * each, first + full, n - full
            if n and left:
                slots.append(Slot(length, rank, first, left, capacity - free))
                put(free - left * length, first, 1)
                left, first, n = 0, first + 1, n - 1
            put(free, first, n)
    return slots


def place(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to rows with a ``length``: each row's place in a packed sequence.

    Offsets within a sequence are gapless from 0. Lengths lie between 1 and ``capacity``;
    others, and NULL, raise an error. Columns named sequence_id, offset, pack_task or
    pack_rank are replaced. Ranks start as running numbers within (task, length); the tasks'
    small counts give the offsets that make them global, so no length's rows meet in one task.
    """
    pieces = pieces.drop("sequence_id", "offset", "pack_task", "pack_rank")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length"))
            n = lengths.to_numpy(zero_copy_only=False)
            if len(n) and (lengths.null_count or n.min() < 1 or n.max() > capacity):
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            n = n.astype(np.int64)
            order = np.argsort(n, kind="stable")
            ranks = np.empty(len(n), np.int64)
            ranks[order] = np.arange(len(n)) - np.searchsorted(n[order], n[order]) + seen[n[order]]
            seen += np.bincount(n, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(n), task)), pa.array(ranks)], [*batch.schema.names, "pack_task", "pack_rank"])

    longs = [StructField("pack_task", LongType()), StructField("pack_rank", LongType())]
    ranked = stage_table(pieces.mapInArrow(number, StructType([*pieces.schema.fields, *longs])), "ranked-pieces")
    counts = ranked.groupBy("pack_task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("pack_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("pack_task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("pack_base"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(plan_slots(histogram, capacity) or [Slot(0, 0, 0, 1, 0)], np.int64)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    most = max(histogram.values(), default=0) + 1

    def take_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = slots[:, 0] * most + slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "pack_rank"))
            slot = slots[np.searchsorted(starts, length.astype(np.int64) * most + rank, side="right") - 1]
            nth = rank - slot[:, 1]
            sequence, offset = slot[:, 2] + nth // slot[:, 3], slot[:, 4] + nth % slot[:, 3] * length
            keep = [k for k, c in enumerate(batch.schema.names) if c != "pack_rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(sequence), pa.array(offset)], [*(batch.schema.names[k] for k in keep), "sequence_id", "offset"])

    longs = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    rows = ranked.join(bases, ["pack_task", "length"]).select(*pieces.columns, (F.col("pack_rank") + F.col("pack_base")).alias("pack_rank"))
    return rows.mapInArrow(take_slots, StructType([*pieces.schema.fields, *longs]))
