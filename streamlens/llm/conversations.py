"""Repair of conversations whose turns are damaged, with the fewest edits, by divide and conquer in linear space."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root

# What has been said so far: nothing, a system turn, or last a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What a turn of a role leads to; a conversation is well formed if it ends with nothing or an assistant's turn.
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
#: The role that may be set or inserted in a state.
NEXT = {state: role for (state, role) in FOLLOWS if role in ROLES}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: A turn is a letter: its role's initial (x: any other), in capitals if it must go; ">" before it stands for a truncated one.
KINDS = [role + fault for role in "suax" for fault in ("", "!", ">")]
END = len(KINDS)


def _moves(kind: int) -> list[list[tuple[int, str] | None]]:
    """Cost and edits of the best way from state to state over a turn of a kind, inserted turns before it included."""
    best: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in STATES]
    for start in STATES:
        state = start
        for inserted in range(3):
            if kind == END:
                ways = [(0, "", NOTHING)] if state in (NOTHING, ASSISTANT) else []
            else:
                role, fault = KINDS[kind][0], KINDS[kind][1:]
                ways = [(DELETE, "D", state)]
                if fault != "!":
                    more = TRUNCATED if fault else 0
                    ways.append((REROLE + more, "R", FOLLOWS[state, NEXT[state]]))
                    if (state, role) in FOLLOWS:
                        ways.append((KEEP + more, "K", FOLLOWS[state, role]))
            for cost, edit, end in ways:
                way = (cost + INSERT * inserted, "I" * inserted + edit)
                best[start][end] = min(way, best[start][end] or way)
            state = FOLLOWS[state, NEXT[state]]
    return best


MOVES = [_moves(kind) for kind in range(END + 1)]

# A vector holds for each state the least cost of reaching it and the place of its edits in the alphabet among those of
# the four states. Edits up to a turn end with an edit of that turn, so none begins with another, and places decide.
Vector = tuple[tuple[int, int] | None, ...]


def _ranked(ways: list[tuple | None]) -> Vector:
    places = {way[1:]: place for place, way in enumerate(sorted((x for x in ways if x), key=lambda x: x[1:]))}
    return tuple(way and (way[0], places[way[1:]]) for way in ways)


def forward(kinds: bytes, start: int) -> Vector:
    """The vector after the turns, from a state before them."""
    vector: Vector = tuple((0, 0) if state == start else None for state in STATES)
    for kind in kinds:
        moves = MOVES[kind]
        ways: list[tuple | None] = [None] * 4
        for state, reached in enumerate(vector):
            if reached:
                for end, move in enumerate(moves[state]):
                    if move:
                        way = (reached[0] + move[0], reached[1], move[1])
                        if not ways[end] or way < ways[end]:
                            ways[end] = way
        vector = _ranked(ways)
    return vector


def backward(kinds: bytes, end: int) -> list[int | None]:
    """For each state before the turns, the least cost of going on to a state after them."""
    costs: list[int | None] = [0 if state == end else None for state in STATES]
    for kind in reversed(kinds):
        costs = [min((move[0] + costs[k] for k, move in enumerate(moves) if move and costs[k] is not None), default=None) for moves in MOVES[kind]]
    return costs


def edits(kinds: bytes, start: int = NOTHING, end: int = NOTHING) -> str:
    """The cheapest edits (K keep, R set the role, D delete, I insert before) between two states, of equal ones the first in the alphabet.

    Vectors from both ends meet at the middle turn. They show which state the best edits pass there, and each half is
    solved on its own, so that no table of all turns is kept.
    """
    return _short_edits(kinds, start, end) if len(kinds) <= 16 else _halved(kinds, start, end)


def _halved(kinds: bytes, start: int, end: int) -> str:
    if len(kinds) == 1:
        return MOVES[kinds[0]][start][end][1]
    left, right = kinds[: len(kinds) // 2], kinds[len(kinds) // 2 :]
    crossings = [(reached[0] + rest, reached[1], state) for state, (reached, rest) in enumerate(zip(forward(left, start), backward(right, end), strict=True)) if reached and rest is not None]
    state = min(crossings)[2]
    return edits(left, start, state) + edits(right, state, end)


_short_edits = lru_cache(100_000)(_halved)


def _kinds(turns: pa.Table) -> bytes:
    return turns["kind"].to_numpy().astype(np.uint8).tobytes()


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int], bool]]:
    """Sorted rows as tables of whole conversations, with the offsets of those, and whether nothing follows."""
    held: list[pa.RecordBatch] = []

    def offsets(table: pa.Table) -> list[int]:
        names = table["conversation"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        return [0, *(np.flatnonzero(np.diff(names)) + 1).tolist(), len(table)]

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            if batch.column("conversation")[batch.num_rows - 1] != held[0].column("conversation")[0]:
                table = pa.Table.from_batches(held)
                cuts = offsets(table)
                yield table.slice(0, cuts[-2]).combine_chunks(), cuts[:-1], False
                held = table.slice(cuts[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, offsets(table), True


def _outer(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int], dict[int, tuple[int, bool]]]]:
    """Whole conversations of a part, with the keys of those that may go on in another part: its first and its last."""
    first = True
    for table, offsets, last in _whole(batches):
        part = table["part"][0].as_py()
        keys = {len(offsets) - 2: (part, False)} if last else {}
        if first:
            keys[0] = (part, True)
        first = False
        yield table, offsets, keys


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first and the last conversation of a part cost from each state to each."""
    for table, offsets, keys in _outer(batches):
        if keys:
            vectors = [[way or (None, None) for state in STATES for way in forward(_kinds(table.slice(offsets[k], offsets[k + 1] - offsets[k])), state)] for k in keys]
            names = table["conversation"].take(pa.array([offsets[k] for k in keys])).combine_chunks()
            columns = [pa.array([x[0] for x in keys.values()], pa.int32()), pa.array([x[1] for x in keys.values()])]
            yield pa.RecordBatch.from_arrays([names, *columns, *(pa.array([[way[n] for way in x] for x in vectors], pa.list_(pa.int64())) for n in (0, 1))], ["conversation", "part", "first", "costs", "places"])


def _crossings(priced: list) -> dict[tuple[int, bool], tuple[int, int, bool]]:
    """For conversations in several parts: the states before and after the turns in each, and whether it is the last part."""
    parts: dict = {}
    for row in sorted(priced, key=lambda x: (x.part, not x.first)):
        parts.setdefault(row.conversation, []).append(row)
    found = {}
    for rows in parts.values():
        vector, came = forward(b"", NOTHING), []
        for row in rows:
            ways: list[tuple | None] = [None] * 4
            for state, reached in enumerate(vector):
                for end in STATES if reached else ():
                    if (cost := row.costs[4 * state + end]) is not None:
                        way = (reached[0] + cost, reached[1], row.places[4 * state + end], state)
                        ways[end] = min(way, ways[end] or way)
            came.append([way and way[3] for way in ways])
            vector = _ranked([way and way[:3] for way in ways])
        state = min((reached[0] + MOVES[END][state][NOTHING][0], reached[1], state) for state, reached in enumerate(vector) if reached)[2]
        for row, before in zip(reversed(rows), reversed(came), strict=True):
            last = row is rows[-1]
            found[row.part, row.first] = (before[state], NOTHING if last else state, last)
            state = before[state]
    return found


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation an optional system turn and then user and assistant in turn, ending with the assistant.

    One row per edit, in the order of `place`: `conversation`, `place`, `edit` (K keep, R set the role, D delete, I insert), its
    `cost`, the turn's number `turn`, `role`, `text` and `fault`, and `new_role`. The repaired conversation is all but the
    deleted rows, with their new roles. Setting a role and inserting a turn cost 3, deleting 4, and a truncated turn that
    stays 3. Blank turns and those whose role and text came earlier must go. Of equally cheap repairs, that whose edits
    come first in the alphabet is taken.

    Turns are taken by number, null first, and at one number by role and text. A null role or text counts as empty. Roles
    count by their first letter. Turns without a conversation's name are one conversation. Without turns the result is
    empty. Other columns are ignored.

    The turns are sorted into ranges of about equal size, so a long conversation lies in several tasks: each says what
    its part costs between any two states, and only two such answers per task reach the driver.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.groupBy("conversation", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("said", F.md5(F.concat_ws("\n", "role", "text")))
    again = rows.groupBy(F.col("conversation").alias("_name"), F.col("said").alias("_said")).agg(F.count("*").alias("_turns"), F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("_first")).where("_turns > 1")
    rows = rows.join(again, F.col("conversation").eqNullSafe(F.col("_name")) & (F.col("said") == F.col("_said")), "left")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    earlier = F.col("_turns").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first"))
    fault = F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    # Of copies with one number the first stays as it is.
    copies = F.array_repeat(F.when(last == "", "blank").otherwise("duplicate"), F.col("copies").cast("int") - 1)
    rows = rows.select("conversation", "turn", "role", "text", "said", F.posexplode(F.concat(F.array(fault), copies)).alias("copy", "fault"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.instr(F.lit("sua"), F.substring("role", 1, 1)) - 1).otherwise(3)
    must_go = F.when(F.col("fault").isin("blank", "duplicate"), 1).when(F.col("fault") == "truncated", 2).otherwise(0)
    order = [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), "role", "said", "copy"]
    rows = rows.withColumn("kind", (initial * 3 + must_go).cast("int")).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("conversation", "turn", "role", "text", "fault", "kind", F.spark_partition_id().alias("part")).checkpoint()

    name = rows.schema["conversation"].dataType.simpleString()
    priced = rows.select("conversation", "kind", "part").mapInArrow(_price, f"conversation {name}, part int, first boolean, costs array<long>, places array<long>")
    crossings = _crossings(priced.collect())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for table, offsets, keys in _outer(batches):
            place = table["part"][0].as_py() << 33 if place is None else place
            kinds, at, of, made, costs, new_roles = _kinds(table), [], [], [], [], []
            for k, (row, end) in enumerate(zip(offsets, offsets[1:], strict=False)):
                state, goal, last = crossings[keys[k]] if k in keys else (NOTHING, NOTHING, True)
                for edit in edits(kinds[row:end] + bytes([END] * last), state, goal):
                    role, cost = NEXT[state], {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
                    at.append(None if edit == "I" else row)
                    of.append(offsets[k])
                    new_roles.append(ROLES[role] if edit in "RI" else None)
                    if edit != "I":
                        role = role if edit == "R" else KINDS[kinds[row]][0]
                        cost += TRUNCATED if edit != "D" and KINDS[kinds[row]][1:] == ">" else 0
                        row += 1
                    state = state if edit == "D" else FOLLOWS[state, role]
                    made.append(edit)
                    costs.append(cost)
            taken = table.select(["turn", "role", "text", "fault"]).take(pa.array(at, pa.int64()))
            columns = [table["conversation"].take(pa.array(of, pa.int64())), pa.array(range(place, place + len(at)), pa.int64()), pa.array(made, pa.string()), pa.array(costs, pa.int64()), *taken.columns, pa.array(new_roles, pa.string())]
            place += len(at)
            yield from pa.table(columns, ["conversation", "place", "edit", "cost", "turn", "role", "text", "fault", "new_role"]).combine_chunks().to_batches()

    number = rows.schema["turn"].dataType.simpleString()
    return rows.mapInArrow(repair, f"conversation {name}, place long, edit string, cost long, turn {number}, role string, text string, fault string, new_role string").withColumnRenamed("conversation", conversation)


def repair_report(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per repaired conversation: what was wrong with it, what the repair costs, its edits, and a digest of the result.

    `gaps` are missing turn numbers, `illegal` the neighbours whose roles don't follow each other, `audit` the edits in order,
    `repaired_sha256` the digest of the lines `role:text`. A task reads the rows of a conversation in order and keeps none.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for name, edit, cost, turn, role, text, fault, new_role in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if now is None or now["name"] != name:
                    done += [now] if now else []
                    now = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0) | {"name": name, "audit": [], "digest": hashlib.sha256(), "begun": False, "role": None, "low": None, "high": None}
                now["audit"].append(edit)
                now["cost"] += cost
                if edit != "I":
                    now["illegal"] += now["role"] is not None and now["role"] + role[:1] not in ("su", "ua", "au")
                    now["role"] = role[:1]
                    if fault:
                        now[fault] += 1
                    if turn is not None and turn != now["high"]:
                        now |= {"turns": now["turns"] + 1, "low": turn if now["low"] is None else now["low"], "high": turn}
                if edit != "D":
                    now["digest"].update(f"{chr(10) * now['begun']}{new_role or role}:{text or ''}".encode())
                    now["begun"] = True
            if done:
                yield _reports(done, batch.schema.field(0).type)
        if now:
            yield _reports([now], batch.schema.field(0).type)

    name = repaired.schema[conversation].dataType.simpleString()
    rows = repaired.repartition(conversation).sortWithinPartitions(conversation, "place")
    rows = rows.select(conversation, "edit", "cost", "turn", "role", "text", "fault", "new_role")
    return rows.mapInArrow(report, f"{conversation} {name}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def _reports(found: list[dict], name: pa.DataType) -> pa.RecordBatch:
    columns = {"name": pa.array([x["name"] for x in found], name), "gaps": pa.array([x["high"] - x["low"] + 1 - x["turns"] if x["turns"] else 0 for x in found], pa.int64())}
    columns |= {key: pa.array([x[key] for x in found], pa.int64()) for key in ("blank", "duplicate", "truncated", "illegal", "cost")}
    columns |= {"audit": pa.array(["".join(x["audit"]) for x in found]), "digest": pa.array([x["digest"].hexdigest() for x in found])}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
