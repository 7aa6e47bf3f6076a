"""Conversation repair against a plain search over all edits."""

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

from sunlit.llm.conversations import conversation_digests, plan_repairs, repair_summary, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string, part int"
NAMES = {"u": "user", "a": "assistant"}


def repaired(rows):
    """Faults, cost, audit and result of one conversation, by trying every edit."""
    rows, seen, kinds = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])), set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        kinds.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, state):
        options, inserted = [], ()
        for _ in range(3):  # more insertions in a row would only add whole pairs
            before, due = (2 * len(inserted), "I" * len(inserted)), "a" if state == "u" else "u"
            ways = [(3, "D", state, ())] if i < len(rows) else []
            if i < len(rows) and kinds[i] in ("", "truncated"):
                _, role, text = rows[i]
                more = kinds[i] == "truncated"
                ways.append((2 + more, "R", due, (f"{NAMES[due]}:{text}",)))
                if role[:1] == due or (role[:1] == "s" and state == ""):
                    ways.append((more, "K", role[:1], (f"{role}:{text}",)))
            for price, letter, then, turn in ways:
                cost, letters, turns = best(i + 1, then)
                options.append((before[0] + price + cost, before[1] + letter + letters, inserted + turn + turns))
            if i == len(rows) and state in ("", "a"):
                options.append((*before, inserted))
            inserted, state = (*inserted, f"{NAMES[due]}:"), due
        return min(options)

    cost, audit, turns = best(0, "")
    known = {r[0] for r in rows} - {None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(turns).encode()).hexdigest(),
    )


def made_up_turns():
    """Random damaged chats (invented for this test), one of them long and one without an id."""
    rng, rows = random.Random(3), []
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "ok", "été\n."]
    for conv in [*range(150), None]:
        for i in range(400 if conv == 7 else rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice([*texts, None]) if rng.random() < 0.4 else f"{rng.random()}" + rng.choice(["", "."])
            turn = rng.choice([i, i, i, i + 1, None])
            rows += [(conv, turn, role, text, "x", 1)] * rng.choice([1, 1, 1, 2])
    return rows


def results(turns):
    plan = plan_repairs(turns)
    digests = {r.conv: r.sha256 for r in conversation_digests(repaired_turns(turns, plan)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return {r.conv: (*tuple(r)[1:], digests.get(r.conv, empty)) for r in repair_summary(plan).collect()}


def test_repairs_are_the_cheapest_and_first(spark):
    rows, by_conv = made_up_turns(), defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conv[conv].append((turn, " " if role is None else role, " " if text is None else text))
    got = results(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert len(got) == len(by_conv)
    for conv, own in by_conv.items():
        if conv != 7:
            assert got[conv] == repaired(own), (conv, own)


def test_a_conversation_over_many_partitions_is_repaired_as_one(spark):
    rng = random.Random(4)
    rows = [(1, i, rng.choice(["user", "assistant", "system"]), f"{i}" + rng.choice(["", "."]), "", 0) for i in range(300)]
    turns = spark.createDataFrame(rows, SCHEMA)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert plan_repairs(turns).count() > 3
        got = results(turns)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got[1] == repaired([r[1:4] for r in rows])


def test_no_turns(spark):
    assert results(spark.createDataFrame([], SCHEMA)) == {}
