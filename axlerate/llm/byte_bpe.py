"""Byte-level BPE from a rank file: texts to token ids and back, by recursive SQL in each task.

A text is split into words by the vocabulary's pattern. Words that a worker hasn't met go to DuckDB
together, as one row for each token and position. A recursive query joins neighbours with the
merge table and contracts each word's leftmost pair of the lowest rank, until no word has a pair
left. Ids become bytes again by a join with the vocabulary and an ordered aggregate.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from axlerate.llm.worker_cache import give_back, keep

#: What counts as a word in the vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes encoded, and tokens decoded, at a time; a longer text goes alone. They bound what a worker holds beside its words.
CHARS, TOKENS = 1_000_000, 400_000
#: Words that a Python worker remembers from task to task before it starts afresh, and the bytes from which a word is long.
WORDS, LONG = 700_000, 100

# A row's number and its pair's rank share one integer, so that one minimum finds the leftmost best pair.
ENCODE_WORDS = """
WITH RECURSIVE steps(word, pos, token, going) AS (
    SELECT word, pos, token, true FROM letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT s.word, s.n, s.token, m.rank
            FROM (
                SELECT word, token, row_number() OVER o AS n, lead(token) OVER o AS next_token, lead(word) OVER o AS next_word
                FROM steps WHERE going WINDOW o AS (ORDER BY word, pos)
            ) s
            LEFT JOIN merges m ON m.left_id = s.token AND m.right_id = CASE WHEN s.next_word = s.word THEN s.next_token END
        ),
        lowest AS (SELECT word, min((rank::BIGINT << 40) | n) AS best FROM pairs GROUP BY word)
        SELECT word, n, CASE WHEN n = best & ((1::BIGINT << 40) - 1) THEN rank ELSE token END, best IS NOT NULL
        FROM pairs JOIN lowest USING (word)
        WHERE best IS NULL OR n <> (best & ((1::BIGINT << 40) - 1)) + 1
    )
)
SELECT word, pos, token FROM steps WHERE NOT going ORDER BY word, pos
"""

# The same for long words. If no pair with the merged token ranks lower than the merge itself, a step
# contracts all pairs of the best rank; of overlapping ones, every second from the left.
ENCODE_LONG_WORDS = """
WITH RECURSIVE steps(word, pos, token, going) AS (
    SELECT word, pos, token, true FROM letters
    UNION ALL
    SELECT word, pos, CASE WHEN taken THEN rank ELSE token END, best IS NOT NULL
    FROM (
        SELECT *, lag(taken, 1, false) OVER o AS gone
        FROM (
            SELECT *, fits AND (n - max(CASE WHEN fits THEN 0 ELSE n END) OVER o) % 2 = 1 AS taken
            FROM (
                SELECT *, coalesce(rank = best AND (final OR pos = min(CASE WHEN rank = best THEN pos END) OVER (PARTITION BY word)), false) AS fits
                FROM (
                    SELECT s.*, m.rank, m.final, min(m.rank) OVER (PARTITION BY s.word) AS best
                    FROM (
                        SELECT word, pos, token, lead(token) OVER o AS next_token, row_number() OVER o AS n
                        FROM steps WHERE going WINDOW o AS (PARTITION BY word ORDER BY pos)
                    ) s
                    LEFT JOIN merges m ON m.left_id = s.token AND m.right_id = s.next_token
                )
            ) WINDOW o AS (PARTITION BY word ORDER BY pos)
        ) WINDOW o AS (PARTITION BY word ORDER BY pos)
    ) WHERE NOT gone
)
SELECT word, pos, token FROM steps WHERE NOT going ORDER BY word, pos
"""

DECODE = """
SELECT text, unhex(string_agg(bytes, '' ORDER BY pos)) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


@lru_cache(maxsize=1)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=1)
def _merges(path: str) -> pa.Table:
    """Every pair of tokens that make a third, its rank, and whether no pair with the third ranks lower."""
    ranks = _ranks(path)
    pairs = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
    left, right, rank = np.array(pairs, np.int32).reshape(-1, 3).T
    lowest = np.full(max(ranks.values()) + 1, np.iinfo(np.int32).max)
    np.minimum.at(lowest, left, rank)
    np.minimum.at(lowest, right, rank)
    return pa.table({"left_id": left, "right_id": right, "rank": rank, "final": lowest[rank] > rank})


def _database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
    for name, rows in tables.items():
        db.register("rows", rows)
        db.execute(f"CREATE TABLE {name} AS FROM rows")
        db.unregister("rows")
    return db


def _query(db: duckdb.DuckDBPyConnection, sql: str, name: str, rows: pa.Table) -> dict[str, np.ndarray]:
    """The result's columns; ``rows`` is there under ``name``."""
    db.register(name, rows)
    found = db.execute(sql).fetchnumpy()
    db.unregister(name)
    return found


def _places(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each of the lengths, end to end."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


class _Encoder:
    """The words that a worker has met, and their ids end to end."""

    def __init__(self, path: str):
        self.ranks, self.db = _ranks(path), _database(merges=_merges(path))
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Words that are tokens themselves keep their id; the others are contracted from their bytes."""
        data = [w.encode() for w in words]
        whole = np.array([self.ranks.get(d, -1) for d in data], np.int32)
        sizes = np.array([len(d) for d in data])
        numbers, ids = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
        for sql, chosen in ((ENCODE_WORDS, (whole < 0) & (sizes < LONG)), (ENCODE_LONG_WORDS, (whole < 0) & (sizes >= LONG))):
            if len(which := np.flatnonzero(chosen)):
                tokens = self.of_byte[np.frombuffer(b"".join(data[k] for k in which), np.uint8)]
                letters = pa.table({"word": np.repeat(which, sizes[which]), "pos": _places(sizes[which]), "token": tokens})
                found = _query(self.db, sql, "letters", letters)
                numbers.append(found["word"])
                ids.append(found["token"])
        numbers, ids = np.concatenate(numbers), np.concatenate(ids)
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.ids = np.concatenate([self.ids, ids[np.argsort(numbers, kind="stable")]])
        self.lengths = np.concatenate([self.lengths, np.bincount(numbers, minlength=len(words))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids end to end, and how many each has."""
        pieces = [self.split(t) for t in texts]
        if len(self.words) > WORDS:
            self.forget()
        if new := set().union(*pieces).difference(self.words):
            self.learn(sorted(new))
        used = np.fromiter(map(self.words.__getitem__, chain.from_iterable(pieces)), np.int64)
        lengths, starts = self.lengths[used], self.lengths.cumsum() - self.lengths
        ids = self.ids[np.repeat(starts[used], lengths) + _places(lengths)]
        ends = np.concatenate([[0], lengths.cumsum()])[np.cumsum([0, *map(len, pieces)])]
        return ids, np.diff(ends)


def _parts(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Ranges of rows with up to ``most`` in all, or a single larger row."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, side="right")))
        yield slice(first, last)
        first = last


def encode(text: Column, path: str) -> Column:
    """The ids of a text's tokens, as an array of integers; ``path`` names the file of base64 tokens and ranks.

    Special tokens in a text are plain text. NULL and empty texts have no ids.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = keep(("byte-level BPE", path), lambda: _Encoder(path))
        for texts in batches:
            texts = texts.fill_null("").cast(pa.large_string())
            sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1])
            for part in _parts(sizes, CHARS):
                flat, lengths = encoder.encode(texts[part].to_pylist())
                yield pa.ListArray.from_arrays(np.concatenate([[0], lengths.cumsum()]).astype(np.int32), flat)
        give_back()

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes that the ids stand for. Ids outside the vocabulary stand for none; a NULL array has no ids."""

    @F.arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = _ranks(path)
        db = _database(vocabulary=pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": [t.hex() for t in ranks]}))
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in _parts(lengths, TOKENS):
                sizes = lengths[part]
                tokens = pa.table({"text": np.repeat(np.arange(len(sizes)), sizes), "pos": _places(sizes), "token": batch[part].flatten()})
                found = _query(db, DECODE, "tokens", tokens)
                out = [b""] * len(sizes)
                for k, data in zip(found["text"].tolist(), found["bytes"]):
                    out[k] = bytes(data)
                yield pa.array(out, pa.binary())
        db.close()
        give_back()

    return texts(ids)
