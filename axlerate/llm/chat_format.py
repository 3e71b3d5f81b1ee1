"""Training text from chat records of different layouts.

A record is JSON. The paths of its nested fields, hashed, choose a declarative layout that says
where its turns are. Every turn is written between marks; where a role or text contains the
marks' own characters they are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
FORMATTED = "layout string, text string, loss array<struct<first:long,last:long>>"
DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: in a list, or in one field for each role, in order."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()  # (field, role)
    optional: frozenset[str] = field(default_factory=frozenset)

    def paths(self) -> list[str]:
        return [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"] if self.turns else [f for f, _ in self.fields]


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value"),
    Layout("instruction", fields=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=frozenset({"system", "input"})),
    Layout("prompt", fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=frozenset({"system"})),
    Layout("question", fields=(("system", "system"), ("question", "user"), ("answer", "assistant")), optional=frozenset({"system"})),
)
#: The names of the roles in records that say who a turn is from; others keep theirs.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: object, prefix: str = "") -> set[str]:
    """The paths of all values in a record; those of list items have [] in place of the number."""
    if isinstance(record, dict):
        return set().union(*(field_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in record.items()))
    if isinstance(record, list):
        return set().union({f"{prefix}[]"}, *(field_paths(v, f"{prefix}[]") for v in record)) - ({f"{prefix}[]"} if record else set())
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _by_fingerprint(layouts: tuple[Layout, ...]) -> dict[str, Layout]:
    """Each layout under the fingerprint of its paths, once for each choice of its optional ones."""
    found = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for left_out in itertools.combinations(sorted(layout.optional), n):
                found[fingerprint(set(layout.paths()) - set(left_out))] = layout
        if layout.turns:
            found[fingerprint({f"{layout.turns}[]"})] = layout  # no turns
    return found


_LAYOUTS = _by_fingerprint(LAYOUTS)
_PATHS = {p for layout in LAYOUTS for p in (*layout.paths(), *([f"{layout.turns}[]"] if layout.turns else []))}


def canonical_turns(record: object) -> tuple[str, list[tuple[str, str]]] | None:
    """The layout's name and the (role, text) turns of a record; None if no layout fits it.

    Fields that no layout knows don't matter. NULL texts and roles are empty; missing optional fields,
    and NULL ones, make no turn.
    """
    layout = _LAYOUTS.get(fingerprint(field_paths(record) & _PATHS))
    if layout is None:
        return None
    if layout.turns:
        turns = [(t.get(layout.role), t.get(layout.text)) for t in record[layout.turns]]
    else:
        turns = [(role, record.get(name)) for name, role in layout.fields if name not in layout.optional or record.get(name) is not None]
    as_text = lambda v: "" if v is None else v if isinstance(v, str) else json.dumps(v, ensure_ascii=False)
    names = ROLES if layout.role == "from" else {}
    return layout.name, [(names.get(as_text(role), as_text(role)), as_text(text)) for role, text in turns]


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def write_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the character ranges that a model is to learn: the texts of one role."""
    out, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role).replace(chr(10), chr(92) + 'n')}\n", escape(text)
        if role == learned:
            loss.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), loss


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def conversation_records(rows: DataFrame) -> DataFrame:
    """conv_id and record (JSON) from rows of single turns, in the order of turn, then role, then text.

    A conversation is one training example, so its turns meet in one row.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def _format(records: pa.Array) -> pa.Array:
    rows = []
    for record in records:
        try:
            found = canonical_turns(json.loads(record.as_py() or "null"))
        except json.JSONDecodeError:
            found = None
        text, loss = write_turns(found[1]) if found else (None, None)
        rows.append((found and found[0], text, loss and [{"first": a, "last": b} for a, b in loss] if loss else loss))
    kinds = [pa.string(), pa.string(), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))]
    return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["layout", "text", "loss"])


def _digests(texts: pa.Array, losses: pa.Array) -> pa.Array:
    rows = []
    for text, loss in zip(texts, losses.to_pylist()):
        text = text.as_py() or ""
        turns = read_turns(text)
        learned = "".join(unescape(text[s["first"] : s["last"]]) for s in loss or [])
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), learned)]
        rows.append((len(turns), digests[0], len(learned), digests[1], len(text)))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def format_records(record: Column) -> Column:
    """The layout and training text of a JSON record, and the character ranges under the loss mask.

    All three are NULL for a record that is NULL, isn't JSON or has an unknown layout.
    """
    return F.arrow_udf(_format, FORMATTED)(record)


def read_back(text: Column, loss: Column) -> Column:
    """Digests of the turns, and of the text under the loss mask, as read from a formatted text."""
    return F.arrow_udf(_digests, DIGESTS)(text, loss)
