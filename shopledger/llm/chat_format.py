r"""Chat formatting: heterogeneous records to canonical turns to one training text.

Records arrive as JSON in many layouts: lists of messages, prompt and
completion pairs, instructions with an optional input. The set of nested field
paths of a record is its fingerprint. A declarative mapping is looked up by
fingerprint and turns the record into (role, text) turns; adding a layout
means adding a line to ``LAYOUTS``.

The turns are written as

    ### role: text</turn>

Texts and roles may contain the markers themselves. A backslash is doubled
and each marker is broken by one, so an escaped text never contains a marker
and the formatted text can be read back exactly. ``loss_spans`` marks the
assistant texts, the only part that a model is trained to produce.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Messages(NamedTuple):
    """A list of turns with the fields that hold role and text."""

    turns: str
    role: str
    text: str


class Fields(NamedTuple):
    """Turns held by fields of their own: (role, fields joined by a blank line)."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]


LAYOUTS = {
    ("messages[].content", "messages[].role"): Messages("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): Messages("conversations", "from", "value"),
    ("messages[]",): Messages("messages", "role", "content"),
    ("conversations[]",): Messages("conversations", "from", "value"),
    ("completion", "prompt"): Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    ("prompt", "response", "system"): Fields(
        (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    ("instruction", "output"): Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    ("input", "instruction", "output"): Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
}
#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_SURROGATE = re.compile("[\ud800-\udfff]")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def field_paths(value, path: str = "") -> set[str]:
    """The nested field paths of a JSON value; list items share the path of their list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) or {f"{path}[]"}
    return {path}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode(errors="surrogatepass")).hexdigest()[:16]


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}


def canonical_turns(record: dict, mapping: Messages | Fields) -> list[tuple[str, str]] | None:
    """The (role, text) turns of ``record``; missing and null values are empty.

    None if a turn is no object or a field is no text: the record only looks
    like the layout.
    """
    if isinstance(mapping, Messages):
        listed = record[mapping.turns]
        if not all(isinstance(turn, dict) for turn in listed):
            return None
        turns = [(turn.get(mapping.role), [turn.get(mapping.text)]) for turn in listed]
    else:
        turns = [(role, [record.get(field) for field in fields]) for role, fields in mapping.turns]
    if not all(_is_text(value) for role, texts in turns for value in (role, *texts)):
        return None
    return [(ROLES.get(role, role) or "", "\n\n".join(text for text in texts if text)) for role, texts in turns]


def _is_text(value) -> bool:
    """Whether ``value`` is null or a text without broken surrogate pairs, which no file could hold."""
    return value is None or isinstance(value, str) and not _SURROGATE.search(value)


def escape(text: str) -> str:
    """``text`` without any turn marker; ``unescape`` gives it back."""
    return re.sub("(?<=#)#", r"\\#", text.replace("\\", "\\\\")).replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of ``turns`` and the (start, end) character spans of its assistant texts."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts.append(f"{head}{body}</turn>\n")
        size += len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns behind a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_records(records: DataFrame, key: str, record: str = "record") -> DataFrame:
    """Format the JSON objects in column ``record``.

    Returns ``key``, ``layout`` (the fingerprint), ``formatted`` and
    ``loss_spans``. A record in an unknown layout, one that is NULL or no JSON
    object, has NULL in ``formatted`` and ``loss_spans``; its fingerprint tells
    which mapping is missing. So has a record in a known layout whose turns or
    texts are of another kind, such as numbers. A record without turns gives an
    empty text.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for value in frame["record"]:
                try:
                    parsed = json.loads(value or "null")
                    layout = fingerprint(field_paths(parsed)) if isinstance(parsed, dict) else None
                except (ValueError, RecursionError):  # no JSON, or nested without end
                    layout = None
                mapping = MAPPINGS.get(layout)
                turns = canonical_turns(parsed, mapping) if mapping else None
                text, spans = (None, None) if turns is None else format_turns(turns)
                rows.append((layout, text, None if turns is None else [{"start": a, "end": b} for a, b in spans]))
            done = pd.DataFrame(rows, columns=["layout", "formatted", "loss_spans"], dtype=object)
            done.insert(0, key, frame["key"].array)
            yield done

    kind = records.schema[key].dataType.simpleString()
    return records.select(F.col(key).alias("key"), F.col(record).alias("record")).mapInPandas(
        run, f"`{key}` {kind}, layout string, formatted string, loss_spans array<struct<start: int, end: int>>")


def training_digest(formatted: DataFrame, key: str) -> DataFrame:
    """Read formatted texts back: what turns they hold and what text the loss mask covers.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line break; ``loss_sha256`` the unescaped text under the mask. Rows without
    a formatted text have NULL figures.
    """
    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, spans in zip(frame["formatted"], frame["loss_spans"]):
                if text is None:
                    rows.append((None,) * 5)
                    continue
                turns = read_turns(text)
                loss = "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
                whole = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            done = pd.DataFrame(rows, columns=columns, dtype=object)
            done.insert(0, key, frame["key"].array)
            yield done

    kind = formatted.schema[key].dataType.simpleString()
    return formatted.select(F.col(key).alias("key"), "formatted", "loss_spans").mapInPandas(
        run, f"`{key}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")
