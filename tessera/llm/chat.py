"""Conversations as training text, with the parts that a model is to learn marked."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of
from tessera.llm.templates import compile_template

TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|im_start|>' + message['role'] | one_line | escape }}\n"
    "{% if message['role'] == 'assistant' %}"
    "{% generation %}{{ message['text'] | escape }}{% endgeneration %}"
    "{% else %}{{ message['text'] | escape }}{% endif %}"
    "<|im_end|>\n"
    "{% endfor %}")
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, also where backslashes are already in it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def any_lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "one_line": one_line, "trim": str.strip}


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation's turns, in the order of ``turn``, by a template.

    Returns ``conv_id, part, text, learnt``: the text in parts of bounded size
    and, for each stretch to learn, its ``start`` and ``length`` in characters.
    Turns that tie are ordered by role and text. Null roles and texts count as
    empty, and rows without a conv_id form one conversation. A conversation is
    read turn by turn, so its length does not matter for memory.
    """
    compile_template(template, FILTERS)
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                        ("learnt", pa.list_(span))])

    def messages(batches):
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                yield conv, {"role": role or "", "text": text or ""}

    def parts(batches) -> Iterator[tuple]:
        render = compile_template(template, FILTERS)
        for conv, own in groupby(messages(batches), key=lambda m: m[0]):
            number, held, size, learnt = 0, [], 0, []
            for text, mark in render({"messages": (m for _, m in own)}):
                if mark:
                    learnt.append({"start": size, "length": len(text)})
                held.append(text)
                size += len(text)
                if size >= PART_CHARS:
                    yield conv, number, "".join(held), learnt
                    number, held, size, learnt = number + 1, [], 0, []
            if held or not number:
                yield conv, number, "".join(held), learnt

    def run(batches):
        yield from batches_of(parts(batches), schema, weight=lambda row: len(row[2]))

    return (turns.select(F.col("conv_id").cast("bigint"), "turn", F.col("role").cast("string"),
                         F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id bigint, part bigint, text string, "
                             "learnt array<struct<start: bigint, length: bigint>>"))


def read_conversations(parts: DataFrame) -> DataFrame:
    """Read text written with the standard template back, and sum it up.

    Returns for each conversation ``n_turns``, the digest of its roles and texts
    (each followed by a line end), number and digest of the characters to learn,
    and ``formatted_chars``, the length of the formatted text.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])

    def sums(batches) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(
            *(batch.column(c).to_pylist() for c in ("conv_id", "text", "learnt"))))
        for conv, own in groupby(rows, key=lambda r: r[0]):
            turns, loss, count, chars, size, rest = sha256(), sha256(), 0, 0, 0, ""
            for _, text, learnt in own:
                size += len(text)
                for span in learnt:
                    part = unescape(text[span["start"]:span["start"] + span["length"]])
                    chars += len(part)
                    loss.update(part.encode())
                rest, end = rest + text, 0
                for turn in TURN.finditer(rest):
                    role, said = any_lines(unescape(turn[1])), unescape(turn[2])
                    turns.update(f"{role}\n{said}\n".encode())
                    count, end = count + 1, turn.end()
                rest = rest[end:]
            if rest:
                raise ValueError(f"conversation {conv} does not end with a turn")
            yield conv, count, turns.hexdigest(), chars, loss.hexdigest(), size

    def run(batches):
        yield from batches_of(sums(batches), schema)

    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))
