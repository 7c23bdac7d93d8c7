"""The cheapest edits equal a search over all edits; repaired conversations are sound."""

import itertools
import random
import re

from slotwright.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, conv string, audit int"
GRAMMAR = re.compile(r"(s?(ua)+)?\Z")


def searched(rows):
    """Try every string of edits in order of length; (cost, edits) of the best."""
    best = (1 << 30, "")
    for n in range(len(rows) + 3):
        for letters in itertools.product("DIKR", repeat=n):
            if sum(x != "I" for x in letters) != len(rows):
                continue
            roles, cost, at = "", 0, 0
            for x in letters:
                role, fault = rows[at] if x != "I" else ("", "")
                at += x != "I"
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[x] + (fault == "t" and x != "D")
                if x != "D":
                    if fault and fault in "bd":
                        break
                    roles += role if x == "K" else "a" if roles[-1:] == "u" else "u"
            else:
                if GRAMMAR.match(roles):
                    best = min(best, (cost, "".join(letters)))
    return best


def test_edits_equal_a_search_over_all_edits():
    r, endings = random.Random(3), repair.Endings()
    for n in range(5):
        for _ in range(25):
            rows = [(r.choice("suuaaa?"), r.choice("...tbd")) for _ in range(n)]
            assert endings.edits("".join(map("".join, rows))) == searched(rows), rows


def test_equal_endings_share_their_nodes():
    endings = repair.Endings()
    endings.edits("s." + "u.a." * 50)
    met = len(endings)
    endings.edits("u.a." * 50)
    endings.edits("ut" + "u.a." * 50)
    assert len(endings) == met + 1


def test_faults_and_repaired_rows(spark):
    # Made-up chat turns for the test.
    turns = [(1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 4, "user", "Hi?"), (1, 5, "assistant", "And so"),
             (2, None, None, None), (2, None, "user", "\t\n"), (3, 7, "assistant", "Alone. \n"),
             (4, 1, "system", "Be brief."), (4, 2, "user", "Why?"), (4, 2, "user", "Why?"), (4, 3, "assistant", "So."),
             (None, 1, "user", "No id."), (5, 2, "tool", "x" * 100_000 + "!")]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    found = repair.audits(table)
    got = {r.conv: tuple(r)[1:] for r in found.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {"1": (2, 0, 1, 1, 0, 6, "KKDD"), "2": (0, 2, 0, 0, 1, 6, "DD"), "3": (0, 0, 0, 0, 0, 2, "IK"),
                   "4": (0, 0, 1, 0, 1, 3, "KKDK"), None: (0, 0, 0, 0, 0, 2, "KI"), "5": (0, 0, 0, 0, 0, 3, "D")}
    rows = {}
    for r in repair.repaired(table, found).collect():
        rows.setdefault(r.conv, []).append((r.position, r.role, r.text))
    assert rows == {"1": [(0, "user", "Hi?"), (1, "assistant", "Yes.")],
                    "3": [(0, "user", ""), (1, "assistant", "Alone. \n")], None: [(0, "user", "No id."), (1, "assistant", "")],
                    "4": [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So.")]}
    assert repair.audits(table.limit(0)).count() == 0


def test_long_conversations_are_put_together_from_pieces(spark, monkeypatch):
    monkeypatch.setattr(repair, "TURNS_PER_PIECE", 7)
    table = spark.range(200).selectExpr("0L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                        "concat(id, '.') text")
    row = repair.audits(table).first()
    assert (row.audit, row.cost, row.gaps) == ("K" * 200, 0, 0)
