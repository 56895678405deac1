"""Repairing conversations against a search over all edits."""

import heapq
import itertools
import re

from phrasefill.llm import repair


def cheapest(rows):
    """Cost, audit and turns ``(row or -1, role initial)`` of the best edits of ``(role initial, fault)`` rows.

    Paths leave the queue by cost, then audit, so the first complete one is the answer.
    """
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, row, before, turns = heapq.heappop(queue)
        if row == len(rows) and before in ("", "a"):
            return cost, audit, list(turns)
        other = "a" if before == "u" else "u"
        push = lambda more, edit, role, at, kept: heapq.heappush(
            queue, (cost + more, audit + edit, at, role, turns if kept is None else (*turns, (kept, role))))
        push(3, "I", other, row, -1)
        if row < len(rows):
            role, fault = rows[row]
            push(4, "D", before, row + 1, None)
            if fault not in (1, 2):
                more = 3 * (fault == 3)
                push(3 + more, "R", other, row + 1, row)
                if role == other or (role == "s" and not before):
                    push(more, "K", role, row + 1, row)


def test_edits_are_the_cheapest_and_least():
    kinds = list(itertools.product("suax", range(4)))
    cases = [list(c) for n in range(3) for c in itertools.product(kinds, repeat=n)]
    cases += [[kinds[(i * k + k) % 16] for i in range(5)] for k in range(1, 200)]
    codes = [[4 * fault + "xsua".index(role) for role, fault in case] for case in cases]
    for case, (cost, audit, rows, roles) in zip(cases, repair.plan_edits(codes)):
        turns = [(row, role[0] if role else case[row][0]) for row, role in zip(rows, roles)]
        assert (cost, audit, turns) == cheapest(case), case
        assert re.fullmatch("(s?(ua)+)?", "".join(role for _, role in turns))


def test_long_conversation_between_short_ones():
    sound = [2, 3] * 5000
    (a, b, c) = repair.plan_edits([[2, 3], sound, []])
    assert a[:2] == (0, "KK") and b[:2] == (0, "K" * 10000) and c == (0, "", [], [])


def test_rows_with_odd_values(spark):
    """Invented rows: nulls, ties, an unknown role, repeated rows and a column named like one made inside."""
    rows = [(1, 0, "user", "Why?", 1), (1, 0, "user", "Why?", 1), (1, 3, "assistant", "So", 1),
            (1, None, "system", "Be kind.", 1),
            (2, 0, None, None, 1), (None, 5, "tool", "x.", 1), (None, 5, "", "y!", 1), (3, 1, "user", "\t\n", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    got = {r["conv_id"]: r.asDict(recursive=True) for r in repair.repair_conversations(turns).collect()}
    assert got[1] | {"conv_id": None} == {
        "conv_id": None, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 7,
        "audit": "KKDK", "repaired": [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Why?"},
                                      {"role": "assistant", "text": "So"}]}
    assert (got[2]["blank"], got[2]["audit"], got[2]["repaired"]) == (1, "D", [])
    assert (got[None]["illegal"], got[None]["cost"], got[None]["audit"]) == (1, 6, "RR")
    assert (got[3]["gaps"], got[3]["blank"], got[3]["cost"]) == (0, 1, 4)
    assert repair.repair_conversations(turns.limit(0)).count() == 0
