import heapq
import random
import re

from trafficlens.llm import conversations
from trafficlens.llm.conversations import Turn


def plain_repair(turns):
    """Try all edits in order of cost, without merging any two ways."""
    heap, best = [(0, "", 0, "")], None
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        ways = [(2, "I", at, roles + r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            ways.append((3, "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                ways += [(extra, "K", at + 1, roles + role)] + [(2 + extra, "R", at + 1, roles + r) for r in "ua"]
        for more, letter, now, made in ways:
            if re.fullmatch("(s?(ua)*u?)?", made):
                heapq.heappush(heap, (cost + more, audit + letter, now, made))


def test_cheapest_edits_against_all_ways():
    rng = random.Random(2)
    for _ in range(400):
        turns = tuple(Turn(rng.choice("suuaa t"), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(6)))
        assert conversations.cheapest_edits(turns) == plain_repair(turns), turns


def test_long_conversations():
    orderly = tuple(Turn("ua"[i % 2], None) for i in range(20000))
    assert conversations.cheapest_edits(orderly) == (0, "K" * 20000)
    assert conversations.cheapest_edits(orderly[1:]) == (2, "I" + "K" * 19999)


def test_repairs_with_odd_rows(spark):
    # Made-up conversations.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello. "), (1, 5, "user", "Bye"),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 1, "assistant", "Well!"),
        (3, None, None, None), (4, 3, "assistant", " \n"), (None, None, "user", "Yes."), (None, None, "assistant", "No."),
    ]
    df = spark.createDataFrame([(*r, 7, "x") for r in rows], "conv_id long, turn long, role string, text string, gaps int, key string")
    found = {r.conv_id: r for r in conversations.repaired_conversations(df).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 0, 1, 0, 3, "KKKD")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello. ")]
    assert tuple(found[2])[1:8] == (0, 0, 1, 0, 1, 3, "KDK")
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 3, "D", []) and tuple(found[4])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    # Without numbers the turns go by role, so the assistant's comes first.
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 4, "IKKI")
    assert [tuple(t) for t in found[None].repaired] == [("user", ""), ("assistant", "No."), ("user", "Yes."), ("assistant", "")]
    assert conversations.repaired_conversations(df.limit(0)).count() == 0
