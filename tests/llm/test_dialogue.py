"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256

from tessera.llm import dialogue

SHAPE = re.compile(r"(s?(ua)+)?")


def searched(rows):
    """Cheapest edits, earliest in the alphabet, by trying all of them in order of cost.

    ``rows`` are (role initial, has to go, cut off).
    """
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(rows) and SHAPE.fullmatch(roles):
            return cost, edits
        key = (at, roles[-2:], len(roles) > 2)
        if key in seen:
            continue
        seen.add(key)
        if not SHAPE.fullmatch(roles) and not SHAPE.fullmatch(roles + "a") and not SHAPE.fullmatch(roles + "ua"):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(rows):
            initial, gone, cut = rows[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if not gone:
                heapq.heappush(heap, (cost + 5 * cut, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 1 + 5 * cut, edits + "R", at + 1, roles + role))
    raise AssertionError("there is always a repair")


def spelled(rows):
    return "".join("x" if gone else initial.upper() if cut else initial for initial, gone, cut in rows)


def test_cheapest_edits_equal_a_search_over_all_edits():
    rng = random.Random(3)
    cases = {spelled(rows): rows for rows in (
        [(rng.choice("ssuuuaaao"), rng.random() < .2, rng.random() < .2) for _ in range(rng.randint(0, 7))]
        for _ in range(1500))}
    solved = {s: (cost, edits) for s, cost, edits in dialogue.solve(sorted(s[::-1] for s in cases))}
    assert solved == {s: searched(rows) for s, rows in cases.items()}


def test_states_of_common_endings_are_computed_once(monkeypatch):
    made = []
    one = dialogue.state_before
    monkeypatch.setattr(dialogue, "state_before", lambda s, after: made.append(s) or one(s, after))
    endings = sorted(s[::-1] for s in ("suaua", "uaua", "xua", "ua", "a"))
    assert len(list(dialogue.solve(endings))) == 5
    assert len(made) == len({e[:n] for e in endings for n in range(1, len(e) + 1)})


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
    (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "cut"), (2, None, "user", " \t"),
    (3, 0, "assistant", ""), (4, None, None, None), (None, 1, "user", "No id!"), (None, 2, "assistant", "Right."),
    (5, 0, "user", "x" * 200_000 + "."), (5, 1, "tool", "y."),
]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string") \
        .selectExpr("*", "'other' as digest", "1 as kind")
    report, repaired = dialogue.repair(turns)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 8, "DDDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                   4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 0, 1, 1, "KR")}
    digests = {r.conv_id: r.repaired_sha256 for r in dialogue.repaired_digests(repaired).collect()}
    assert digests.keys() == {1, None, 5}
    assert digests[None] == sha256(b"user:No id!\nassistant:Right.").hexdigest()
    assert digests[5] == sha256(b"user:" + b"x" * 200_000 + b".\nassistant:y.").hexdigest()


def test_empty_table(spark):
    report, repaired = dialogue.repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert report.count() == repaired.count() == 0
