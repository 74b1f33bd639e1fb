"""Format conversations for chat training, with a mask of the text to learn."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What marks turns here or in other common templates: <|...|>, <s>, </s>, [INST] and [/INST].
CONTROL = r"\||/?s>|/?INST\]"
ESCAPE = (rf"([<\[])(\\*)({CONTROL})", r"\1\\\2\3")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
#: Inside a role, what closes the role's mark.
ROLE_ESCAPE = (r"\|(\\*)>", r"|\\\1>")
ROLE_UNESCAPE = re.compile(r"\|\\(\\*)>")
LEARNED = "assistant"
FORMATTED = "conv_id long, formatted string, learned array<struct<start:long,end:long>>"
#: Bytes of text to assemble at a time, unless one conversation is longer.
ASSEMBLED = 4 << 20


def first_turns(conv: pa.Array) -> np.ndarray:
    """Where runs of equal ids, null among them, begin."""
    values = np.stack([pc.is_valid(conv).to_numpy(zero_copy_only=False), pc.fill_null(conv, 0).to_numpy()])
    return np.flatnonzero(np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0)))


def assemble(conv: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One formatted string per run of equal ``conv``.

    The lengths of all segments give their places in one buffer, which is filled by scattering the
    bytes of each kind of segment at once.
    """
    roles, texts = (pc.replace_substring_regex(x, *ESCAPE) for x in (roles, texts))
    roles = pc.replace_substring_regex(roles, *ROLE_ESCAPE)
    kinds = [pa.array(["<|"]), roles, pa.array(["|>\n"]), texts, pa.array(["<|end|>\n"])]
    turns = len(conv)
    lengths = np.empty((turns, len(kinds)), dtype=np.int64)
    for k, segments in enumerate(kinds):
        lengths[:, k] = pc.binary_length(segments).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]), dtype=np.uint8)
    for k, segments in enumerate(kinds):
        _, bounds, data = segments.buffers()
        source = np.frombuffer(bounds, dtype=np.int32)[segments.offset : segments.offset + len(segments)].astype(np.int64)
        shift = np.repeat(starts[:, k] - np.cumsum(lengths[:, k]) + lengths[:, k], lengths[:, k])
        place = np.arange(len(shift))
        take = place + np.repeat(source - np.cumsum(lengths[:, k]) + lengths[:, k], lengths[:, k])
        out[place + shift] = np.frombuffer(data or b"", dtype=np.uint8)[take]
    first = first_turns(conv)
    bounds = np.append(starts[first, 0], len(out))
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
    learned = np.flatnonzero(pc.equal(roles, LEARNED).to_numpy(zero_copy_only=False))
    base = np.repeat(bounds[:-1], np.diff(np.append(first, turns)))[learned]
    spans = pa.StructArray.from_arrays([pa.array(starts[learned, 3] - base), pa.array(ends[learned, 3] - base)], names=["start", "end"])
    masks = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, np.append(first, turns)).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([conv.take(pa.array(first)), formatted.cast(pa.string()), masks], names=["conv_id", "formatted", "learned"])


def format_chats(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text) as one string.

    A turn becomes ``<|role|>``, a line feed, its text, ``<|end|>`` and a line feed. Control
    strings of this and other common templates inside a role or text get a backslash behind their
    first character, which ``read_chat`` takes out again. ``learned`` lists the byte ranges of the
    assistant's texts.

    Rows are ordered by turn, nulls first, and those with equal turns by role and text; repeated
    rows are repeated turns. Turns with a null conv_id form one conversation. A null role or text is an empty one. An empty table gives no rows and
    other columns are ignored. A conversation is one value, so it must fit into a task's memory.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            if waiting and batch["conv_id"][0].as_py() != waiting[0]["conv_id"][-1].as_py():
                yield from joined(waiting)
                waiting = []
            last = int(first_turns(batch["conv_id"])[-1])
            if last:
                yield from joined([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from joined(waiting)

    def joined(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = pa.concat_batches(parts)
        first = first_turns(turns["conv_id"])
        before = np.cumsum(pc.binary_length(turns["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)[first]
        cuts = [*first[np.flatnonzero(np.diff(before // ASSEMBLED, prepend=-1))].tolist(), len(turns)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            part = turns.slice(begin, end - begin)
            yield assemble(part["conv_id"], part["role"], part["text"])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(chats, FORMATTED)


def unescaped(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for part in formatted.split("<|end|>\n")[:-1]:
        role, text = part[2:].split("|>\n", 1)
        turns.append((unescaped(ROLE_UNESCAPE.sub(r"|\1>", role)), unescaped(text)))
    return turns


def learned_text(formatted: str, learned: list[dict]) -> str:
    """All text under the mask, as it was before formatting."""
    data = formatted.encode()
    return "".join(unescaped(data[span["start"] : span["end"]].decode()) for span in learned)
