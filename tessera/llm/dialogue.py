"""Repair conversations whose turns are missing, repeated, cut off or out of turn.

A repaired conversation has an optional system turn, then user and assistant in
alternation, ending with the assistant; it may be empty. Each row is kept, given
another role or deleted, and turns without text are inserted, at the least cost.

What to do with a row depends only on its role and fault and on those of the rows
after it. Conversations are therefore spelled as strings of such symbols, equal
strings are solved once, and strings with a common ending share its states in an
automaton that grows from the end (a DAWG whose suffixes are merged). Each state
holds, for every place in the grammar, the cost to the end and the first edit of
the best way there; following these edits spells the whole way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import batches_of
from tessera.llm.storage import stored

# Places in the grammar: at the start, after the system turn, after a user turn and
# after an assistant turn. NEXT has the role that may follow and where it leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# A row's symbol is the initial of its role (o: any other role), in capitals if its
# text is cut off, or x if it has to go.
GONE = "x"
BLANKS = " \t\n\x0b\x0c\r"


# Turns with the same number are ordered by role and text; a digest stands for the
# rest of a long text.
HEAD = 64
ORDER = ["turn", "role", "head", "digest"]


def with_inserts(edits: list[tuple[int, str]]) -> tuple:
    """Costs and first edits of a state, where inserting a turn is cheaper or equally
    cheap and earlier in the alphabet. Costs are positive, so two rounds suffice."""
    for _ in range(3):
        for place, (_, after) in NEXT.items():
            edits[place] = min(edits[place], (edits[after][0] + INSERT, "I"))
    return tuple(edits)


END = with_inserts([(0, ""), (1 << 60, ""), (1 << 60, ""), (0, "")])


def state_before(symbol: str, after: tuple) -> tuple:
    """The automaton's state for a row followed by the rows of the state ``after``."""
    edits = []
    for place, (role, then) in NEXT.items():
        ways = [(after[place][0] + DELETE, "D")]
        if symbol != GONE:
            extra = CUT_OFF if symbol.isupper() else 0
            ways.append((after[then][0] + REROLE + extra, "R"))
            if symbol.lower() == role:
                ways.append((after[then][0] + extra, "K"))
            if symbol.lower() == "s" and place == START:
                ways.append((after[SYSTEM][0] + extra, "K"))
        edits.append(min(ways))
    return with_inserts(edits)


def best_edits(symbols: str, states: list[tuple]) -> str:
    """Follow the first edits from the start; ``states[i]`` has the last i rows ahead."""
    place, left, edits = START, len(symbols), []
    while edit := states[left][place][1]:
        edits.append(edit)
        if edit == "K" and symbols[-left].lower() == "s":
            place = SYSTEM
        elif edit != "D":
            place = NEXT[place][1]
        left -= edit != "I"
    return "".join(edits)


def solve(endings: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """Cost and edits of each string of symbols, given backwards and in order.

    In this order strings with a common ending follow each other, so every state
    is computed once, and only those of the present string are held.
    """
    states, last = [END], ""
    for ending in endings:
        same = 0
        while same < min(len(last), len(ending)) and last[same] == ending[same]:
            same += 1
        del states[same + 1:]
        for symbol in ending[same:]:
            states.append(state_before(symbol, states[-1]))
        symbols, last = ending[::-1], ending
        yield symbols, states[-1][START][0], best_edits(symbols, states)


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its symbols and the numbers of its faults."""
    text = F.rtrim(F.translate("text", BLANKS[1:], " " * 5))
    facts = turns.select("conv_id", *ORDER, (text == "").alias("blank"),
                         (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("cut_off"))
    # Equal rows need no order among each other.
    again = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    facts = facts.withColumn("again", F.row_number().over(again) > 1)
    schema = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()),
                        ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
                        ("symbols", pa.string())])

    def spell(batches) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv, own in groupby(rows, key=lambda r: r[0]):
            first = last = None
            distinct = blanks = repeats = cut = illegal = 0
            before, symbols = "", bytearray()
            for _, turn, role, blank, cut_off, again in own:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                initial = role[:1]
                illegal += bool(symbols) and before + initial not in ("su", "ua", "au")
                before = initial
                blanks, repeats = blanks + blank, repeats + (again and not blank)
                symbol = initial if initial and initial in "sua" else "o"
                if blank or again:
                    symbol = GONE
                elif cut_off:
                    cut, symbol = cut + 1, symbol.upper()
                symbols += symbol.encode()
            gaps = 0 if first is None else last - first + 1 - distinct
            yield conv, gaps, blanks, repeats, cut, illegal, symbols.decode()

    return (facts.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "again")
            .select("conv_id", "turn", "role", "blank", "cut_off", "again")
            .mapInArrow(lambda batches: batches_of(spell(batches), schema, weight=lambda r: len(r[-1])),
                        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                        "illegal bigint, symbols string"))


def cheapest_repairs(symbols: DataFrame) -> DataFrame:
    """``symbols``, ``cost`` and ``audit`` (the edits' initials) of each distinct string.

    Strings are dealt out by their ends, so that common endings meet in one task.
    """
    schema = pa.schema([("symbols", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])

    def run(batches):
        endings = (value.as_py() for batch in batches for value in batch.column(0))
        yield from batches_of(solve(endings), schema, weight=lambda r: 2 * len(r[0]))

    ending = F.reverse("symbols").alias("ending")
    return (symbols.select(ending).distinct().repartitionByRange("ending").sortWithinPartitions("ending")
            .mapInArrow(run, "symbols string, cost bigint, audit string"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them at the least cost.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
    left out. Turns are ordered by number, nulls first, then by role and text. Null
    roles and texts count as empty, and rows without a conv_id are one conversation.

    Returns a report and the repaired turns. The report has ``conv_id``, ``gaps``
    (missing turn numbers), the numbers of ``blank``, ``duplicate``, ``truncated`` rows
    and of ``illegal`` pairs of roles, ``cost`` and ``audit``: K, R, D or I for each
    row kept, given a role, deleted or inserted; of equally cheap repairs the first in
    the alphabet. The repaired turns have ``conv_id``, ``role`` and ``text``; those of a
    conversation follow each other in order within a partition. A conversation is read
    turn by turn, so its length does not matter for memory, but for its edits.
    """
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                         F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .withColumns({"head": F.left("text", F.lit(HEAD)), "digest": F.md5("text")})
    faults = stored(find_faults(turns), "conversation_faults")
    report = stored(faults.join(cheapest_repairs(faults), "symbols").drop("symbols"), "conversation_repairs")
    return report, _edited(turns, report)


def _edited(turns: DataFrame, report: DataFrame) -> DataFrame:
    """Apply each conversation's edits to its rows as they pass by."""
    schema = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv, own in groupby(rows, key=lambda r: r[0]):
            place = START
            audit = next(own)[1]
            for edit in audit:
                role, text = (None, "") if edit == "I" else next(own)[2:]
                if edit == "D":
                    continue
                if edit == "K" and role.startswith("s"):
                    place = SYSTEM
                else:
                    expected, place = NEXT[place]
                    role = role if edit == "K" else ROLES[expected]
                yield conv, role, text

    # The row with a conversation's edits comes before its turns.
    edits = report.select("conv_id", "audit", F.lit(0).alias("kind"))
    rows = turns.withColumn("kind", F.lit(1))
    return (edits.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", *ORDER).select("conv_id", "audit", "role", "text")
            .mapInArrow(lambda batches: batches_of(apply(batches), schema, weight=lambda r: len(r[2])),
                        "conv_id bigint, role string, text string"))


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines.

    Takes the repaired turns as ``repair`` returns them, in their order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def run(batches) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv, own in groupby(rows, key=lambda r: r[0]):
            _, role, text = next(own)
            digest = sha256(f"{role}:{text}".encode())
            for _, role, text in own:
                digest.update(f"\n{role}:{text}".encode())
            yield conv, digest.hexdigest()

    return repaired.mapInArrow(lambda batches: batches_of(run(batches), schema),
                               "conv_id bigint, repaired_sha256 string")
