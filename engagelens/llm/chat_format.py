"""Turn conversation records of any known layout into one training format.

A record's layout is recognised by a fingerprint, the hash of the nested field
paths that carry its turns, which selects a declarative mapping to turns.  Other
fields, such as ids and names, don't matter.  Every turn becomes one
segment of text between control marks, with the span that the loss covers.
Segments of a conversation joined in order are its training text, so a
conversation of any length never has to fit into one row.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and of other common templates, split after the first character.
CONTROL = re.compile(r"(<)(\\*)(\||/?s>|<SYS>>|</SYS>>)|(\[)(\\*)(/?INST\])")
ESCAPED = re.compile(r"(<)\\(\\*)(\||/?s>|<SYS>>|</SYS>>)|(\[)\\(\\*)(/?INST\])")
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` names the field with a list of messages and ``role`` and ``text``
    the fields of a message; without ``turns`` the record is one message.
    ``fixed`` instead lists (role, field) pairs, one turn each.
    """

    paths: tuple[str, ...]
    turns: str | None = None
    role: str = "role"
    text: str = "text"
    fixed: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("role", "text")),
    Layout(("role", "content"), text="content"),
    Layout(("messages[].content", "messages[].role"), "messages", "role", "content"),
    Layout(("conversations[].from", "conversations[].value"), "conversations", "from", "value"),
    Layout(("completion", "prompt"), fixed=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), fixed=(("user", "instruction"), ("assistant", "output"))),
    Layout(("input", "instruction", "output"),
           fixed=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def field_paths(record: object) -> set[str]:
    """Paths of all fields that hold no further fields, with ``[]`` for list items."""
    found, open_items = set(), [("", record)]
    while open_items:
        path, value = open_items.pop()
        if isinstance(value, dict) and value:
            names = [(re.sub(r"([.\[\\])", r"\\\1", k), v) for k, v in value.items()]
            open_items += [(f"{path}.{k}" if path else k, v) for k, v in names]
        elif isinstance(value, list) and value:
            open_items += [(f"{path}[]", v) for v in value]
        else:
            found.add(path)
    return found


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(x.paths): x for x in LAYOUTS}
CARRIERS = {path for x in LAYOUTS for path in x.paths}


def carrying(paths: set[str]) -> set[str]:
    """The paths that lead to roles and texts in some layout, or part of the way, or beyond."""
    leads = lambda a, b: b.startswith((f"{a}.", f"{a}["))
    return {p for p in paths if p in CARRIERS or any(leads(p, c) or leads(c, p) for c in CARRIERS)}


def as_text(value: object) -> str:
    """A field's text; empty for null and empty values, JSON for numbers."""
    return value if isinstance(value, str) else "" if value in (None, [], {}) else json.dumps(value)


def turns_of(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Canonical (role, text) turns; null roles and texts become empty.

    An empty optional field of a fixed layout, such as ``input``, gives no turn.
    """
    if layout.fixed:
        last = len(layout.fixed) - 1
        said = [(role, as_text(record[f])) for role, f in layout.fixed]
        return [turn for i, turn in enumerate(said) if turn[1] or i in (0, last)]
    messages = record[layout.turns] if layout.turns else [record]
    turns = [(as_text(m.get(layout.role)), as_text(m.get(layout.text))) for m in messages]
    return [(ROLES.get(role, role), text) for role, text in turns]


def escape(text: str) -> str:
    """Break every control string by a backslash after its first character."""
    return CONTROL.sub(lambda m: f"{m[1] or m[4]}\\{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return ESCAPED.sub(lambda m: f"{m[1] or m[4]}{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def format_records(records: DataFrame) -> DataFrame:
    """Format records (conv_id, turn, record as JSON) into segments.

    Returns conv_id, turn, part (turn inside the record), layout, formatted,
    loss_start and loss_end (code points in ``formatted``; only assistant texts
    are under the loss).  A record that is no JSON object of a known layout
    gives one row with the fingerprint and null text, so none is lost.
    """
    kinds = {name: records.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, turn, text in zip(frame.conv_id, frame.turn, frame.record):
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                paths = field_paths(record)
                layout = fingerprint(carrying(paths))
                if layout not in MAPPINGS:
                    rows.append((conv, turn, 0, fingerprint(paths), None, None, None))
                    continue
                for part, (role, said) in enumerate(turns_of(record, MAPPINGS[layout])):
                    head, body = f"{TURN}{escape(role)}{TEXT}", escape(said)
                    under = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
                    rows.append((conv, turn, part, layout, head + body + END, *under))
            found = pd.DataFrame(rows, columns=["conv_id", "turn", "part", "layout", "formatted", "loss_start", "loss_end"])
            yield found.astype({"turn": "Int64", "loss_start": "Int64", "loss_end": "Int64"})

    # Ids pass as text, since pandas would round whole numbers beside a null.
    return records.select(F.col("conv_id").cast("string"), "turn", "record").mapInPandas(
        run, f"conv_id string, turn {kinds['turn']}, part int, layout string, formatted string, "
             "loss_start long, loss_end long").withColumn("conv_id", F.col("conv_id").cast(kinds["conv_id"]))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format a table with one row per turn (conv_id, turn, role, text)."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return format_records(turns.select("conv_id", "turn", record.alias("record")))


def read_back(segments: DataFrame) -> DataFrame:
    """One digest per conversation, read from the formatted segments alone.

    Segments pass in order through running digests, so a long conversation is
    never held as a whole.  Equal turn numbers are put in the order of their text.
    Turns without a conv_id make up one conversation.  Records of unknown layout
    have no text to read back and are counted in n_unformatted.
    Columns: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_unformatted.
    """
    id_type = segments.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_unformatted"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv = turns = loss = None
        counts = [0, 0, 0, 0]
        done = lambda: (conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2], counts[3])
        for frame in frames:
            rows = []
            for of, text, start, end in zip(frame.conv_id, frame.formatted, frame.loss_start, frame.loss_end):
                if turns is None or of != conv:
                    rows += [done()] if turns is not None else []
                    conv, turns, loss, counts = of, hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0]
                if text is None:
                    counts[3] += 1
                    continue
                role, said = text[len(TURN):-len(END)].split(TEXT, 1)
                turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                under = unescape(text[int(start):int(end)])
                loss.update(under.encode())
                counts = [counts[0] + 1, counts[1] + len(under), counts[2] + len(text), counts[3]]
            yield pd.DataFrame(rows, columns=names)
        if turns is not None:
            yield pd.DataFrame([done()], columns=names)

    return (segments.repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "part", "formatted")
            .select(F.col("conv_id").cast("string"), "formatted", "loss_start", "loss_end")
            .mapInPandas(run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long, n_unformatted long")
            .withColumn("conv_id", F.col("conv_id").cast(id_type)))
