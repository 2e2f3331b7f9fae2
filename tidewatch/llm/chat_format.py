r"""One training format for conversations of any layout.

Records arrive as JSON in many layouts: a prompt with its response, an
instruction with an optional input, a list of messages.  The paths of a
record's known fields are hashed to a fingerprint, and the fingerprint selects
a declared mapping that turns the record into canonical turns.

The format marks each turn with its role on a line of its own::

    <turn "user">
    text
    </turn>

A control string inside a text gets one more backslash in front than it had,
so no text can open or close a turn, and reading back removes exactly that one.
The loss mask lists where assistant texts lie in the formatted string.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_CONTROL = re.compile(r"(\\*)(</?turn)")
_ESCAPED = re.compile(r"\\(\\*</?turn)")
_OPENING = re.compile(r'<turn ("(?:[^"\\]|\\.)*")>\n')
_CLOSING = "\n</turn>\n"


@dataclass(frozen=True)
class Layout:
    """How a record of one layout becomes turns.

    Either ``turns`` names a list whose entries have ``role`` and ``text``
    fields, or ``parts`` lists the roles with the top-level fields whose texts
    they join.  ``roles`` renames the layout's roles to canonical ones.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> frozenset[str]:
        if self.turns:
            return frozenset({f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"})
        return frozenset(name for _, names in self.parts for name in names)


_SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant"}
LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("turns", turns="turns", role="role", text="text"),
    Layout("speakers", turns="conversations", role="from", text="value", roles=_SPEAKERS),
    Layout("prompt and response", parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt and completion", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question and answer", parts=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction", parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction with input", parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(
        "system, prompt and response",
        parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
    ),
)
_KNOWN_PATHS = frozenset().union(*(layout.paths() for layout in LAYOUTS))


def fingerprint(paths: frozenset[str]) -> str:
    """A short hash of a set of field paths."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS}


def field_paths(record: dict) -> frozenset[str]:
    """Paths of the record's fields that some layout knows; ids and other extras don't count."""
    found = set()
    for name, value in record.items():
        found.add(name)
        if isinstance(value, list):
            found.update(f"{name}[].{inner}" for entry in value if isinstance(entry, dict) for inner in entry)
    return frozenset(found & _KNOWN_PATHS)


def canonical_turns(record: dict) -> tuple[str, list[tuple[str, str]]] | None:
    """The layout's name and the record's (role, text) turns; None for an unknown layout.

    Null roles and texts read as empty.
    """
    layout = _BY_FINGERPRINT.get(fingerprint(field_paths(record)))
    if layout is None:
        return None
    if layout.turns:
        entries = [entry for entry in record[layout.turns] if isinstance(entry, dict)]
        named = [(str(entry.get(layout.role) or ""), str(entry.get(layout.text) or "")) for entry in entries]
        return layout.name, [(layout.roles.get(role, role), text) for role, text in named]
    joined = [(role, "\n\n".join(str(record[n]) for n in names if record[n])) for role, names in layout.parts]
    return layout.name, joined


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the (start, end) code points of its assistant texts."""
    pieces, learned, at = [], [], 0
    for role, text in turns:
        opening = f"<turn {_escape(json.dumps(role))}>\n"
        body = _escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(opening), at + len(opening) + len(body)))
        pieces += [opening, body, _CLOSING]
        at += len(opening) + len(body) + len(_CLOSING)
    return "".join(pieces), learned


def _escape(text: str) -> str:
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, exactly as they went in."""
    turns, at = [], 0
    while at < len(formatted):
        opening = _OPENING.match(formatted, at)
        if opening is None:
            raise ValueError(f"no turn begins at character {at}")
        end = formatted.index(_CLOSING, opening.end())
        turns.append((json.loads(unescape(opening[1])), unescape(formatted[opening.end() : end])))
        at = end + len(_CLOSING)
    return turns


def format_records(records: DataFrame, json_col: str = "record") -> DataFrame:
    """Every row of ``records`` with ``layout``, ``formatted`` and ``learned`` (the loss mask).

    ``json_col`` holds one JSON object per row.  All three are null for null or
    broken JSON and for layouts nobody has declared, so that such records can
    be found; existing columns with these names are replaced.
    """

    @F.pandas_udf("layout string, formatted string, learned array<struct<start: int, end: int>>")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch:
                try:
                    record = json.loads(value) if value is not None else None
                except ValueError:
                    record = None
                found = canonical_turns(record) if isinstance(record, dict) else None
                if found is None:
                    rows.append((None, None, None))
                else:
                    formatted, learned = format_turns(found[1])
                    rows.append((found[0], formatted, [{"start": a, "end": b} for a, b in learned]))
            yield pd.DataFrame(rows, columns=["layout", "formatted", "learned"])

    own = records.drop("layout", "formatted", "learned")
    return own.withColumn("_new", convert(F.col(json_col))).select("*", "_new.*").drop("_new")


def conversation_records(turns: DataFrame) -> DataFrame:
    """One JSON record per ``conv_id`` from rows of (conv_id, turn, role, text), ordered by turn.

    Rows without a turn number come last; rows with the same number are ordered
    by role and text, and repeated rows all stay.  A conversation ends up in
    one formatted string, so its rows meet in one record.
    """
    order = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("turns"))
    entries = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return gathered.select("conv_id", F.to_json(F.struct(entries.alias("turns")), {"ignoreNullFields": "false"}).alias("record"))


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """What reading each formatted conversation back gives: ``n_turns``, a digest of its turns,
    and length and digest of the texts under the loss mask."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read(text: pd.Series, learned: pd.Series) -> pd.DataFrame:
        rows = []
        for value, spans in zip(text, learned):
            turns = read_turns(value)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            loss = "".join(unescape(value[span["start"] : span["end"]]) for span in spans)
            digests = [hashlib.sha256(x.encode("utf-8")).hexdigest() for x in (whole, loss)]
            rows.append((len(turns), digests[0], len(loss), digests[1]))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    summary = formatted.withColumn("_read", read("formatted", "learned"))
    return summary.select("conv_id", "_read.*", F.char_length("formatted").cast("bigint").alias("formatted_chars"))
