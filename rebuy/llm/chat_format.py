"""Formatting conversations for training, so that they can be read back.

Each turn is marked by control strings. A turn is rendered as it is and parsed
again; if the parser doesn't recover the same turn, because its text contains
control strings, what conflicts is escaped and the turn is parsed once more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Characters after which a long conversation goes on in another row.
SEGMENT_CHARS = 1 << 20

#: A turn has its two control strings and none within its role or text, as a
#: tokenizer takes any of them for control, wherever it stands.
_TURN = re.compile(r"""<\|im_start\|>((?:[^<\n]|<(?!\|im_(?:start|end)\|>))*+)\n
                       ((?:[^<]++|<(?!\|im_(?:start|end)\|>))*+)<\|im_end\|>\n""", re.VERBOSE)


def escape(text: str) -> str:
    """Break up every control string with a backslash; strings that look escaped
    get one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns of a formatted text as (role, text), or None if it has anything
    besides turns."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            return None
        turns.append((unescape_role(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn that :func:`parse` reads back, and where its text starts and ends."""
    for name, body in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        head = f"{START}{name}\n"
        rendered = f"{head}{body}{END}\n"
        if parse(rendered) == [(role, text)]:
            return rendered, len(head), len(head) + len(body)
    raise ValueError(f"a turn of role {role!r} can't be read back")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formatted conversations, as ``conv_id``, ``segment``, ``text`` and ``learned``.

    ``learned`` has the start and end of each assistant text: the loss mask. Turns
    are ordered by ``turn`` (null first), then role and text; a null role or text is
    empty, and repeated turns stay. A conversation is one row, or several in the
    order of ``segment`` if it is very long, so no task holds all of it.
    """
    turns = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parts, learned, size, segment, current = [], [], [], 0, 0, None

        def close() -> None:
            if parts:
                rows.append((current, segment, "".join(parts), learned))

        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if parts and (conv_id != current or size >= SEGMENT_CHARS):
                    close()
                    segment, parts, learned, size = segment + 1 if conv_id == current else 0, [], [], 0
                current = conv_id
                rendered, start, end = format_turn(role, text)
                if role == LEARNED_ROLE:
                    learned.append({"start": size + start, "end": size + end})
                parts.append(rendered)
                size += len(rendered)
            yield _batch(rows, spans)
            rows = []
        close()
        yield _batch(rows, spans)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id bigint, segment int, text string, learned array<struct<start:bigint,end:bigint>>")


def _batch(rows: list[tuple], spans: pa.DataType) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.string(), spans]
    return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["conv_id", "segment", "text", "learned"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, per ``conv_id``: ``n_turns``, digests of
    all turns and of all text under the loss mask, its characters
    (``loss_chars``), and those of the whole (``formatted_chars``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def result() -> tuple:
            n, every, loss, chars, size = state
            return current, n, every.hexdigest(), chars, loss.hexdigest(), size

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([r[k] for r in rows], pa.string() if k in (2, 4) else pa.int64()) for k in range(6)], names)

        for batch in batches:
            rows = []
            for conv_id, text, learned in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "learned"))):
                if state is None or conv_id != current:
                    if state:
                        rows.append(result())
                    current, state = conv_id, [0, hashlib.sha256(), hashlib.sha256(), 0, 0]
                for role, body in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{body}\n".encode())
                for span in learned:
                    body = unescape(text[span["start"]:span["end"]])
                    state[2].update(body.encode())
                    state[3] += len(body)
                state[4] += len(text)
            yield table(rows)
        yield table([result()] if state else [])

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format all conversations, write them, and report what is read back."""
    return read_conversations(stored(format_conversations(conversations), "conversations"))
