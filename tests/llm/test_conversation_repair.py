"""Repair of conversations against an exhaustive search.  All turns here are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from warnlens.llm import conversation_repair as cr

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def legal(roles):
    return re.fullmatch("(s?(ua)*u?)?", roles)


def plain_repair(rows):
    """Report and repaired lines by uniform-cost search over all edits, cheapest and then least string first."""
    rows = sorted([(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows],
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        kept = text.strip(BLANKS)
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen
                      else "" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        moves = [(5, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                moves += [(extra, "K", i + 1, role, text)] if role[:1] in ("s", "u", "a") else []
                moves += [(extra + 1, "R", i + 1, new, text) for new in ("user", "assistant")]
        for price, edit, at, role, text in moves:
            if legal(roles + role[0]):
                heapq.heappush(heap, (cost + price, audit + edit, at, roles + role[0], (*out, f"{role}:{text}")))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def report(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    return {r[0]: tuple(r)[1:] for r in cr.repair_report(turns, turns).collect()}


def test_cheapest_repair_takes_the_first_of_equal_edits():
    assert cr.cheapest_repair("ua") == (0, "KK")
    assert cr.cheapest_repair("") == (0, "")
    assert cr.cheapest_repair("uu") == (1, "KR")
    assert cr.cheapest_repair("au") == (2, "RR")
    assert cr.cheapest_repair("uxa") == (2, "KDK")
    assert cr.cheapest_repair("u") == (2, "D")
    assert cr.cheapest_repair("sUA") == (6, "DDD")


def test_chained_blocks_equal_one_search_over_the_whole():
    pick = random.Random(3)
    for _ in range(400):
        turns = "".join(pick.choices("suaxoSUAO", (1, 5, 5, 1, 1, 1, 1, 1, 1), k=pick.randint(2, 14)))
        size = pick.randint(1, 5)
        blocks = [turns[i:i + size] for i in range(0, len(turns), size)]
        cost, edits = cr.chain([cr.repairs(b, False) for b in blocks])
        assert (cost, "".join(a for _, a in edits)) == cr.cheapest_repair(turns), turns


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "It ends with"),
        (3, None, None, None), (3, None, "system", "Be brief."), (3, 7, "tool", "4 results."),
        (4, 0, "", "No role."), (4, 1, "assistant", " \t\n"), (4, 2, "user", "x" * 300_000 + "."),
        (5, 5, "user", "One."), (5, 5, "user", "Two."), (5, 5, "assistant", "Three."), (5, 6, "assistant", "Four."),
        (None, 0, "user", "Nobody's."),
    ]
    got = report(spark, rows)
    assert set(got) == {1, 2, 3, 4, 5}
    for conv in got:
        if conv != 4:  # the plain search has no letter for an empty role
            assert got[conv] == plain_repair([r[1:] for r in rows if r[0] == conv]), conv
    assert got[4][:4] == (0, 1, 0, 0) and got[4][6] == "RDR"


@pytest.mark.parametrize("length", [500])
def test_long_conversation_over_many_blocks(spark, length):
    pick = random.Random(5)
    rows = [(9, i + i // 50, pick.choice(["user", "assistant", "assistant", "system"]),
             pick.choice(["", "Same.", f"Turn {i}", *[f"Turn {i}."] * 7])) for i in range(length)]
    assert report(spark, rows)[9] == plain_repair([r[1:] for r in rows])


def test_conversations_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.")], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    got = {r.conv_id: r for r in cr.repair_report(turns, ids).collect()}
    assert got[2][1:7] == (0,) * 6 and got[2].audit == "" and got[2].repaired_sha256 == hashlib.sha256().hexdigest()
    assert got[1].audit == "KK"
    assert cr.repair_report(turns.limit(0), turns.limit(0)).count() == 0


def test_repaired_turns_and_clashing_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "a", 1), (1, 1, "user", "Again.", "b", 2)],
                                  SCHEMA + ", at string, block int")
    _, repaired = cr.repair_conversations(turns)
    assert [(r.edit, r.role, r.text) for r in repaired.orderBy("step").collect()] == [
        ("K", "user", "Hi."), ("R", "assistant", "Again.")]
