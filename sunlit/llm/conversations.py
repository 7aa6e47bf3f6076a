"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn. Turns that are blank or repeat an earlier one have to go; the others may be kept,
given another role or deleted, and empty turns may be inserted. A dynamic program over the
turns finds the cheapest edits and, among equals, those whose letters sort first.

Its backward costs are stored at checkpoints only, a square root of the turns apart. The
walk forward, which emits the edits, computes each block between two of them again. The same
holds between tasks: turns are sorted over all partitions, so that a conversation of any
length may span many. Each partition's share of it is one fragment with the costs between
its ends. These are chained on the driver: at most two conversations of a partition go on in
another, so there are never more than two such fragments for each partition.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

DELETE, INSERT, RENAME, CUT = 3, 2, 2, 1
#: After nothing, a system, a user or an assistant turn: the state that the turn due next leads to, and its role.
_DUE = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
#: States that a kept turn leads to, by state and role initial.
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: Costs to finish from each state when no turn is left.
_END = (0, 2 * INSERT, INSERT, 0)
_BLANK = r"[\x20\x09-\x0D]"
_TURN = "at, turn, id, initial, copies, free, blank, cut"
_PLAN = (
    "part long, blank long, duplicate long, truncated long, illegal long, first string, last string, "
    "low long, high long, turns long, cost long, audit string, edits array<struct<id: binary, edit: string, role: string>>"
)


@lru_cache(maxsize=1 << 14)
def _costs(turn: tuple[str, int], after: tuple) -> tuple:
    """Least cost from each state before a turn, given those after it."""
    initial, cut = turn
    own = [min(DELETE + after[s], cut + after[_KEPT.get((s, initial), _DUE[s])] + (0 if (s, initial) in _KEPT else RENAME)) for s in range(4)]
    for _ in range(2):
        own = [min(own[s], INSERT + own[_DUE[s]]) for s in range(4)]
    return tuple(own)


def _level(costs: tuple) -> tuple[tuple, float]:
    """Costs above the least one, which is the second result: few such tuples occur."""
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=1 << 14)
def _edit(turn: tuple[str, int], after: tuple, state: int) -> tuple[str, int]:
    """The first letters, in ASCII order, that keep to the least cost, and the state after the turn."""
    now, letters = _costs(turn, after), ""
    while DELETE + after[state] != now[state]:
        if INSERT + now[_DUE[state]] == now[state]:
            letters, state = letters + "I", _DUE[state]
        elif (kept := _KEPT.get((state, turn[0]))) and turn[1] + after[kept] == now[state]:
            return letters + "K", kept
        else:
            return letters + "R", _DUE[state]
    return letters + "D", state


def backward(turns: list[tuple[str, int]], after: tuple) -> tuple:
    """Least cost from each state before all the turns."""
    total = 0
    for turn in reversed(turns):
        after, least = _level(_costs(turn, after))
        total += least
    return tuple(c + total for c in after)


def forward(turns: list[tuple[str, int]], after: tuple, state: int) -> tuple[list[str], int]:
    """The letters for each turn (insertions stand before its own) and the last state."""
    size = isqrt(len(turns)) + 1
    starts = range(0, len(turns), size)
    marks = [_level(after)[0]]
    for at in reversed(starts[1:]):
        marks.append(_level(backward(turns[at : at + size], marks[-1]))[0])
    letters = []
    for at in starts:
        block, costs = turns[at : at + size], [marks.pop()]
        for turn in reversed(block[1:]):
            costs.append(_level(_costs(turn, costs[-1]))[0])
        for turn in block:
            own, state = _edit(turn, costs.pop(), state)
            letters.append(own)
    return letters, state


def _free(turns: list[dict]) -> list[tuple[str, int]]:
    """What the program has to decide on: the turns that need not go."""
    return [(t["initial"], CUT * t["cut"]) for t in turns if t["free"]]


def _plan(part: int, turns: list[dict], after: tuple, state: int, last: bool) -> tuple:
    """A fragment's faults and edits, in the order of ``_PLAN``."""
    choices, _ = forward(_free(turns), after, state)
    choices, audit, edits, cost = iter(choices), [], [], 0
    for turn in turns:
        for letter in next(choices) if turn["free"] else "":
            audit.append(letter)
            role = None
            if letter in "IR":
                state = _DUE[state]
                role = _ROLES[state]
            elif letter == "K":
                state = _KEPT[state, turn["initial"]]
            cost += {"I": INSERT, "R": RENAME, "D": DELETE, "K": 0}[letter] + CUT * (turn["cut"] and letter in "KR")
            if letter != "D":
                edits.append((None if letter == "I" else turn["id"], letter, role))
        forced = turn["copies"] - turn["free"]
        audit.append("D" * forced)
        cost += DELETE * forced
    while last and _END[state]:
        state = _DUE[state]
        audit.append("I")
        cost += INSERT
        edits.append((None, "I", _ROLES[state]))
    blank = sum(t["copies"] for t in turns if t["blank"])
    duplicate = sum(t["copies"] - t["free"] for t in turns if not t["blank"])
    initials = [t["initial"] for t in turns]
    illegal = sum(t["copies"] - 1 for t in turns) + sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    known = {t["turn"] for t in turns} - {None}
    cut = sum(t["free"] and t["cut"] for t in turns)
    return part, blank, duplicate, cut, illegal, initials[0], initials[-1], min(known, default=None), max(known, default=None), len(known), cost, "".join(audit), edits


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for i in range(batch.num_rows):
        yield batch["conv"][i].as_py(), batch["part"][i].as_py(), batch["turns"][i].as_py()


def _crossings(fragments: DataFrame) -> dict[tuple, tuple]:
    """For fragments of conversations in several partitions: costs after them, first state, whether the last."""
    parts = fragments.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1").select("conv")
    several = fragments.alias("f").join(parts.alias("p"), F.expr("f.conv <=> p.conv"), "left_semi")

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, part, turns in (row for batch in batches for row in _rows(batch)):
            costs = [backward(_free(turns), tuple(0 if s == end else inf for s in range(4))) for end in range(4)]
            yield pa.RecordBatch.from_pylist([{"key": conv, "part": part, "costs": [float(c) for row in costs for c in row]}])

    kind = fragments.schema["conv"].dataType.simpleString()
    shares = defaultdict(list)
    for row in several.mapInArrow(between, f"key {kind}, part long, costs array<double>").collect():
        shares[row["key"]].append((row["part"], row["costs"]))
    if not shares:
        return {}
    afters = {}
    for conv, own in shares.items():
        after = _END
        for part, costs in sorted(own, reverse=True):
            afters[conv, part] = after
            after = _level(tuple(min(costs[4 * end + s] + after[end] for end in range(4)) for s in range(4)))[0]

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, part, turns in (row for batch in batches for row in _rows(batch)):
            ends = [forward(_free(turns), afters[conv, part], s)[1] for s in range(4)]
            yield pa.RecordBatch.from_pylist([{"key": conv, "part": part, "ends": ends}])

    ends = {(r["key"], r["part"]): r["ends"] for r in several.mapInArrow(states, f"key {kind}, part long, ends array<long>").collect()}
    out = {}
    for conv, own in shares.items():
        state = 0
        for part, _ in sorted(own):
            out[conv, part] = (afters[conv, part], state, part == max(own)[0])
            state = ends[conv, part][state]
    return out


def _keyed(turns: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """Turns with a key that equal ones share. A null role or text is one space."""
    conv, turn, role, text = columns
    named = turns.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    return named.withColumn("id", F.unhex(F.sha2(F.to_json(F.struct("conv", "turn", "role", "text")), 256)))


def plan_repairs(turns: DataFrame, columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")) -> DataFrame:
    """Per conversation and fragment, the faults found and the edits to make; stored.

    ``columns`` name the conversation, the turn's number, its role and its text. Turns are
    taken by number, null first, and those of one number by role and text. A null
    conversation is one of its own. An empty table gives no row.
    """
    text = F.col("text")
    light = _keyed(turns, columns).select(
        "conv", "turn", "id", "role", F.unhex(F.sha2(text, 256)).alias("digest"), F.substring(text, 1, 32).alias("head"),
        text.rlike(rf"^{_BLANK}*\z").alias("blank"), (~text.rlike(rf"[.!?]{_BLANK}*\z")).alias("cut"),
    )
    keys = ["conv", "turn", "role", "head", "digest", "id", "blank", "cut"]
    copies = light.groupBy(*keys).agg(F.count("*").alias("copies"), F.lit(False).alias("first"))
    # The first of all turns with a role and text is found by grouping, so a phrase that fills a conversation is no hot key.
    first = light.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn", *(k for k in keys if k not in ("conv", "turn", "role", "digest")))).alias("f"))
    first = first.select("conv", "role", "digest", "f.*", F.lit(0).cast("long").alias("copies"), F.lit(True).alias("first"))
    merged = copies.unionByName(first).groupBy(*keys).agg(F.sum("copies").alias("copies"), F.max("first").alias("first"))
    order = ["conv", "turn", "role", "head", "digest"]
    ranked = merged.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.monotonically_increasing_id().alias("at"), "conv", "turn", "id", F.substring("role", 1, 1).alias("initial"), "copies", "blank", "cut", (F.col("first") & ~F.col("blank")).cast("int").alias("free")
    )
    in_order = F.sort_array(F.collect_list(F.struct(*_TURN.split(", ")))).alias("turns")
    fragments = saved(saved(ranked, "turns").groupBy("conv", F.shiftright("at", 33).alias("part")).agg(in_order), "fragments")
    crossings = _crossings(fragments)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _PLAN.split(", edits")[0].split(", ")] + ["edits"]
        for batch in batches:
            rows = [dict(zip(names, _plan(part, turns, *crossings.get((conv, part), (_END, 0, True))))) for conv, part, turns in _rows(batch)]
            for row in rows:
                row["edits"] = [dict(zip(("id", "edit", "role"), e)) for e in row["edits"]]
            columns = pa.RecordBatch.from_pylist(rows, schema=schema)
            yield pa.RecordBatch.from_arrays([batch["conv"], *columns.columns], ["conv", *schema.names])

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(_PLAN))
    return saved(fragments.mapInArrow(plan, f"conv {fragments.schema['conv'].dataType.simpleString()}, {_PLAN}"), "repairs")


def repair_summary(plan: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by their first fault, role changes that are not allowed, cost and edit letters."""
    columns = [c for c in plan.columns if c not in ("conv", "edits")]
    parts = plan.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("p"))
    following = F.slice("p", 2, F.size("p"))

    def total(name: str) -> Column:
        return F.aggregate(f"p.{name}", F.lit(0).cast("long"), lambda a, b: a + b)

    def borders(test) -> Column:
        return F.size(F.filter(F.zip_with(F.slice("p", 1, F.size("p") - 1), following, test), lambda x: x)).cast("long")

    same_turn = borders(lambda a, b: a["high"] == b["low"])
    illegal = borders(lambda a, b: ~F.concat(a["last"], b["first"]).isin("su", "ua", "au"))
    span = F.array_max("p.high") - F.array_min("p.low") + 1 - (total("turns") - same_turn)
    return parts.select(
        "conv", F.coalesce(span, F.lit(0)).alias("gaps"), *(total(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        (total("illegal") + illegal).alias("illegal"), total("cost").alias("cost"), F.array_join("p.audit", "").alias("audit"),
    )


def repaired_turns(turns: DataFrame, plan: DataFrame, columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")) -> DataFrame:
    """The turns after repair: ``conv``, ``part`` and ``place`` (their order), ``edit``, ``role`` and ``text``."""
    texts = _keyed(turns, columns).groupBy("id").agg(F.any_value("role").alias("own_role"), F.any_value("text").alias("text"))
    edits = plan.select("conv", "part", F.posexplode("edits").alias("place", "e")).select("conv", "part", "place", "e.*")
    order = ("conv", "part", "place", "edit")
    kept = edits.join(texts, "id").select(*order, F.coalesce("role", "own_role").alias("role"), "text")
    return kept.unionByName(edits.where("id is null").select(*order, "role", F.lit("").alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, its lines being ``role:text``.

    A digest needs its input in order, so one task reads a conversation, turn by turn.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "role", "text"))):
                if sha is None or key != conv:
                    if sha:
                        done.append((conv, sha.hexdigest()))
                    conv, sha = key, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield _digests(done, batch)
        if sha:
            yield _digests([(conv, sha.hexdigest())], batch)

    def _digests(done: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch["conv"].type), pa.array([d[1] for d in done], pa.string())], ["conv", "sha256"])

    ordered = turns.repartition("conv").sortWithinPartitions("conv", "part", "place").select("conv", "role", "text")
    return ordered.mapInArrow(digest, f"conv {turns.schema['conv'].dataType.simpleString()}, sha256 string")
