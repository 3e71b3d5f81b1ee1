"""Finds and removes the passages that documents share with benchmark items.

The items' words form a generalised suffix automaton. A document's words stream through it;
at each word the automaton knows the longest run of words, ending there, that occurs in some
item. Runs of at least a window's length mark the words they cover.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlerate.llm.worker_cache import keep
from axlerate.sinks.files import stage_table

OVERLAP = "n_words long, n_hit long, items array<string>, spans array<struct<first:int,last:int>>"
#: Bytes to words: lower-cases A-Z and makes a space of every ASCII character but letters and digits.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


class SuffixAutomaton:
    """The runs of words that occur in any of the items, as states with transitions by word."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window = window
        self.windows: dict[tuple[bytes, ...], set[str]] = {}  # a full window -> the items with it
        whole: dict[int, tuple[int, set[str]]] = {}  # state of a short item -> its length and items
        for item, text in items:
            words = words_of(text)
            state = 0
            for word in words:
                state = self._extend(state, word)
            for k in range(len(words) - window + 1):
                self.windows.setdefault(tuple(words[k : k + window]), set()).add(item)
            if 0 < len(words) < window:
                self.windows.setdefault(tuple(words), set()).add(item)
        for run in self.windows:
            if len(run) < window:
                state = 0
                for word in run:
                    state = self.next[state][word]
                whole[state] = len(run), self.windows[run]
        # For each state, the short items that its runs end with: its own and its suffixes'.
        self.short: list[list[tuple[int, set[str]]]] = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short[state] = self.short[self.link[state]] + ([whole[state]] if state in whole else [])

    def _new(self, length: int, link: int, after: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(after)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """A state for the runs of ``state`` plus ``word`` alone, without longer ones."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._new(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def overlaps(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The word ranges (first, after last) covered by windows, merged, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        after, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        state = run = 0
        for k, word in enumerate(words, 1):
            if word not in after[state]:
                while state and word not in after[state]:
                    state = link[state]
                run = length[state]
                if word not in after[state]:
                    continue
            state = after[state][word]
            run += 1
            if run >= window:
                size, found = window, [self.windows[tuple(words[k - window : k])]]
            else:
                size, found = 0, []
            for n, whole in short[state]:
                if n <= run:
                    size = max(size, n)
                    found.append(whole)
            if size:
                items.update(*found)
                first = k - size
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, k))
        return spans, items


def _automaton(items: tuple[tuple[str, str], ...], window: int) -> SuffixAutomaton:
    return keep(("automaton", items, window), lambda: SuffixAutomaton(items, window))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def mark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 1_000_000) -> DataFrame:
    """Adds ``overlap`` to ``docs``: what each whole text shares with the benchmark's items.

    It holds n_words, n_hit (words inside any occurrence of a window), items (the ids, as
    text, of the items with such windows, sorted) and spans (the word ranges hit). A window is
    ``window`` consecutive words of an item, or the whole item if it has fewer. NULL texts have
    no words; items without words or without an id match nothing; items that share an id count
    once. An existing column named overlap is replaced. An automaton holds ``block_bytes`` of
    item texts; a larger benchmark takes further passes over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    docs = docs.withColumn("overlap", F.lit(None).cast(f"struct<{OVERLAP}>"))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        docs = docs.withColumn("overlap", _find(tuple(sorted({(r.item, r.text) for r in block.collect()})), window)("text", "overlap"))
        if k < blocks - 1:
            docs = stage_table(docs, "overlaps")
    return docs


def _find(items: tuple[tuple[str, str], ...], window: int):
    @F.arrow_udf(OVERLAP)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        overlaps = _automaton(items, window).overlaps
        rows = []
        for text, before in zip(texts, earlier.to_pylist()):
            words = words_of(text.as_py())
            spans, found = overlaps(words)
            if before:
                spans = _merged(spans + [(s["first"], s["last"]) for s in before["spans"]])
                found |= set(before["items"])
            rows.append((len(words), sum(b - a for a, b in spans), sorted(found), [{"first": a, "last": b} for a, b in spans]))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))]
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "items", "spans"])

    return find.asNondeterministic()  # evaluated once, also where a filter uses it


def is_contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """True if at least one word in ``one_in`` of a document lies in a benchmark window."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts, spans.to_pylist()):
        text = text.as_py()
        if text and cuts:
            data = text.encode()
            at = [m.span() for m in _WORD.finditer(data)]
            for cut in reversed(cuts):
                data = data[: at[cut["first"]][0]] + data[at[cut["last"] - 1][1] :]
            text = data.decode()
        out.append(text)
    return pa.array(out, pa.string())


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given word ranges, each cut from its first word to its last."""
    return F.arrow_udf(_cut, "string")(text, spans)
