r"""Chat formatting that is proven to read back as the same turns.

A conversation becomes a text of turns, each written as

    ### role:
    text
    </turn>

``read_turns`` is the grammar's parser. Every turn is first written as it is and
parsed; if the parser doesn't recover exactly that turn, the control strings in
it are escaped with a backslash and it is parsed again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = re.compile(r"### |</turn>")
_ESCAPED_CONTROL = re.compile(r"\\(### |</turn>)")
_ACTIVE_CONTROL = re.compile(r"(?<!\\)(?:### |</turn>)")
_HEADER = re.compile(r"### ((?:[^\\:\n]|\\.)*):\n")
_CLOSING = "\n</turn>\n"
_ROLE_ESCAPES = {"\\": "\\\\", ":": "\\:", "\n": "\\n"}
_ROLE_PLAIN = {"\\n": "\n"}

LOSS_ROLE = "assistant"


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the text's written form starts and ends.

    Raises ValueError where the text doesn't follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        header = _HEADER.match(formatted, at)
        closing = header and _ACTIVE_CONTROL.search(formatted, header.end())
        if not closing or not formatted.startswith(_CLOSING, closing.start() - 1) or closing.start() == header.end():
            raise ValueError(f"no complete turn at character {at}")
        start, end = header.end(), closing.start() - 1
        role = re.sub(r"\\.", lambda m: _ROLE_PLAIN.get(m[0], m[0][1:]), header[1])
        turns.append((role, _ESCAPED_CONTROL.sub(r"\1", formatted[start:end]), start, end))
        at = end + len(_CLOSING)
    return turns


def write_turn(role: str, text: str) -> str:
    """One turn in the format, escaped only as far as reading it back needs."""
    escaped_role = re.sub(r"[\\:\n]", lambda m: _ROLE_ESCAPES[m[0]], role)
    escaped_text = _CONTROL.sub(lambda m: "\\" + m[0], text)
    for r, t in ((role, text), (role, escaped_text), (escaped_role, escaped_text)):
        formatted = f"### {r}:\n{t}{_CLOSING}"
        try:
            if [turn[:2] for turn in read_turns(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
    raise ValueError("a turn could not be written so that it reads back the same")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Per row of ``conv_id``, ``turn``, ``role``, ``text``: its turn in the format and the span the loss covers.

    Returns ``conv_id``, ``turn``, ``role``, ``text``, ``formatted``,
    ``loss_start`` and ``loss_end`` (code points in ``formatted``; null unless
    the role is ``assistant``). A conversation's formatted text is its rows'
    in the order of ``turn``. Null roles and texts count as empty; repeated rows
    stay; other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            formatted = [write_turn(r, t) for r, t in zip(columns["role"], columns["text"], strict=True)]
            spans = [read_turns(f)[0][2:] if r == LOSS_ROLE else (None, None) for f, r in zip(formatted, columns["role"])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(formatted, pa.string()), *(pa.array([s[k] for s in spans], pa.int64()) for k in (0, 1))],
                [*batch.schema.names, "formatted", "loss_start", "loss_end"],
            )

    empty = F.lit("")
    rows = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    return rows.mapInArrow(
        write,
        "conv_id bigint, turn bigint, role string, text string, formatted string, loss_start bigint, loss_end bigint",
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of every conversation as read back from ``format_conversations``, one row for each ``conv_id``.

    ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of each
    turn; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss
    spans; ``formatted_chars``. Turns are ordered by ``turn``, those without one
    last, ties by role and text. Rows pass one at a time in that order, so even a
    very long conversation takes little memory.
    """
    fields = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, begun = None, False
        turns = loss = hashlib.sha256()
        n_turns = loss_chars = chars = 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = [f.split()[0] for f in fields.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not begun or conv_id != current:
                    if begun:
                        done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, begun = conv_id, True
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = chars = 0
                for role, said, *_ in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                if start is not None:
                    learned = _ESCAPED_CONTROL.sub(r"\1", text[start:end])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
            if done:
                yield flush()
                done = []
        if begun:
            done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            yield flush()

    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "text"
    )
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(digest, fields)
