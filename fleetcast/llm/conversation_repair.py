"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong role.

A sound conversation is an optional system turn, then user and assistant in turn, ending
with the assistant. :func:`repair_turns` finds the cheapest edits that make it so:

====== ==== =======================================================
keep   0    the turn as it is
rerole 3    the turn under the role that is due, user or assistant
delete 4    needed for blank turns and for repeated ones
insert 3    an empty turn of the role that is due
====== ==== =======================================================

A turn that stays although it is cut off costs 3 more. Of equally cheap lists of edits the
first by the letters D, I, K, R is taken.

Only roles and faults matter to the costs, so a conversation is written as a string with a
letter for each turn. Very many conversations share these strings, and still more share
their ends. The distinct strings are sorted by their ends. Each task then walks an automaton
whose states stand for ends, keeps the way from the last turn to the first, and only adds
what the next string doesn't share. For every state and every point of the grammar it knows
the cheapest cost to go and the edits that lead there. States whose costs differ by a
constant share their transitions, so there are few to work out.

Turns count in the order of ``turn``, nulls first; those of one number by role, then text.
A null role or text is read as one space. A role that starts with another letter than the
three, or has none, fits nowhere. All turns with a null id form one conversation. Repeated rows
are repeated turns. A conversation's turns pass through one task as a stream, and only their
letters are held together, so texts and conversations may be long. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.frames import SPACES, written

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Points of the grammar: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Where an inserted or reassigned turn leads: its role is the one that is due.
_DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: A turn that has to go; others have the initial of their role, a capital when cut off.
_MUST_GO = "x"
_EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}

#: After the last turn: edits that finish the conversation, per point of the grammar.
_FINISH = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Costs to go, and the order of the edits to go, per point of the grammar.
State = tuple[tuple[int, ...], tuple[int, ...]]
END: State = (tuple(INSERT * len(_FINISH[p]) for p in range(4)), tuple(len(_FINISH[p]) for p in range(4)))


@cache
def add_turn(letter: str, after: State) -> tuple[State, tuple[tuple[str, int], ...]]:
    """The state of an end with one more turn in front, and per point of the grammar the edits up to that turn and the next point."""
    costs, order = after
    best = []
    for point in range(4):
        options = []
        for inserted in range(3):
            if inserted:
                point = _DUE[point]
            ways = [("D", DELETE, point)]
            if letter != _MUST_GO:
                more = CUT_OFF if letter.isupper() else 0
                ways.append(("R", REROLE + more, _DUE[point]))
                if (point, letter.lower()) in _KEPT:
                    ways.append(("K", more, _KEPT[point, letter.lower()]))
            options += [(INSERT * inserted + cost + costs[to], "I" * inserted + edit, order[to], to) for edit, cost, to in ways]
        best.append(min(options))
    least = min(cost for cost, *_ in best)
    ranks = sorted({(edits, rank) for _, edits, rank, _ in best})
    state = (tuple(cost - least for cost, *_ in best), tuple(ranks.index((edits, rank)) for _, edits, rank, _ in best))
    return state, tuple((edits, to) for _, edits, _, to in best)


def cheapest_edits(endings: Iterator[str]) -> Iterator[str]:
    """The edits of each conversation, given by its letters from the last to the first. Sorted input shares the most."""
    path, before = [(END, ())], ""
    for ending in endings:
        shared = 0
        while shared < min(len(ending), len(before)) and ending[shared] == before[shared]:
            shared += 1
        del path[shared + 1:]
        for letter in ending[shared:]:
            path.append(add_turn(letter, path[-1][0]))
        before, point, edits = ending, START, []
        for _, ways in reversed(path[1:]):
            letters, point = ways[point]
            edits.append(letters)
        yield "".join(edits) + _FINISH[point]


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _with_faults(rows: DataFrame) -> DataFrame:
    """Adds ``fault``: blank, duplicate, truncated or null. Rows of a conversation meet in one task here."""
    bare = F.rtrim(F.col("text"), F.lit(SPACES))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(bare == "", "blank").when(again, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.repartition("conversation").withColumn("fault", fault)


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault").isNotNull(), F.upper(known)).otherwise(known)


def _edits_of(letters: DataFrame) -> DataFrame:
    """The cheapest edits of each distinct string of ``letters``: letters, edits."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cheapest_edits(iter(batch.column(1).to_pylist())), pa.string())], ["letters", "edits"])

    endings = letters.distinct().select("letters", F.reverse("letters").alias("ending"))
    return endings.repartitionByRange("ending").sortWithinPartitions("ending").mapInArrow(walk, "letters string, edits string")


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its fault and its edit, and the inserted turns: conv_id, turn, role, text, given_role, fault, edit.

    The repaired conversation is made of the rows whose edit is not ``delete``. ``role`` is the
    new role and ``given_role`` the old one, null for inserted turns. A conversation's rows stand
    together and in order; :func:`summarize_repairs` relies on it.
    """
    rows = turns.select(F.col(conv_id).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conversation").orderBy(*_in_order()))
    lettered = _with_faults(rows).select("conversation", F.struct(place.alias("place"), _letter().alias("letter")).alias("at"))
    letters = F.array_join(F.transform(F.array_sort(F.collect_list("at")), lambda at: at["letter"]), "")
    conversations = written(lettered.groupBy("conversation").agg(letters.alias("letters")), "conversations")
    # A conversation's edits travel as a row of their own in front of its turns.
    edits = conversations.join(_edits_of(conversations.select("letters")), "letters").select("conversation", "edits")
    both = _with_faults(edits.unionByName(rows, allowMissingColumns=True)).sortWithinPartitions(F.col("conversation"), F.col("edits").desc_nulls_last(), *_in_order())
    types = dict(both.dtypes)
    schema = f"conv_id {types['conversation']}, turn {types['turn']}, role string, text string, given_role string, fault string, edit string"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, point = None, "", 0, START
        out: list[tuple] = []

        def insert_due() -> None:
            nonlocal at, point
            while edits[at:at + 1] == "I":
                at, point = at + 1, _DUE[point]
                out.append((conversation, None, "assistant" if point == ASSISTANT else "user", "", None, None, "insert"))

        for batch in batches:
            names = batch.schema.names
            for row in zip(*(batch.column(names.index(name)).to_pylist() for name in ("conversation", "edits", "turn", "role", "text", "fault"))):
                if row[1] is not None:
                    insert_due()
                    conversation, edits, at, point = row[0], row[1], 0, START
                    continue
                insert_due()
                _, _, turn, given, text, fault = row
                edit, role = edits[at], given
                at += 1
                if edit == "K":
                    point = _KEPT[point, given[0]]
                elif edit == "R":
                    point = _DUE[point]
                    role = "assistant" if point == ASSISTANT else "user"
                out.append((conversation, turn, role, text, given, fault, _EDITS[edit]))
            yield _batch(out, batch)
            out.clear()
        insert_due()
        if out:
            yield _batch(out, batch)

    def _batch(out: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [like.schema.field("conversation").type, like.schema.field("turn").type, *[pa.string()] * 5]
        columns = zip(*out) if out else [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["conv_id", "turn", "role", "text", "given_role", "fault", "edit"])

    return both.select("conversation", "edits", "turn", "role", "text", "fault").mapInArrow(apply, schema)


def summarize_repairs(edited: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`.

    gaps: numbers missing between the first and the last turn. blank, duplicate, truncated: turns
    with that fault. illegal: neighbouring turns whose roles don't follow each other. cost, audit:
    of the edits, by their initials. repaired_sha256: digest of the repaired turns as ``role:text`` lines.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = dict(edited.dtypes)["conv_id"]
    prices = {"keep": 0, "rerole": REROLE, "delete": DELETE, "insert": INSERT}

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def close() -> None:
            if current is not None:
                first, last, numbers = current["first"], current["last"], current["numbers"]
                current["gaps"] = last - first + 1 - numbers if numbers else 0
                done.append((current["id"], *(current[c] for c in counts), "".join(current["audit"]), current["digest"].hexdigest()))

        for batch in batches:
            for conv_id, turn, role, text, given, fault, edit in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current["id"]:
                    close()
                    current = dict.fromkeys(counts, 0) | {"id": conv_id, "first": None, "last": None, "numbers": 0, "initial": None, "audit": [], "digest": hashlib.sha256(), "lines": 0}
                if edit != "insert":
                    if turn is not None and turn != current["last"]:
                        current["first"] = turn if current["first"] is None else current["first"]
                        current["last"], current["numbers"] = turn, current["numbers"] + 1
                    if current["initial"] is not None and current["initial"] + given[:1] not in ("su", "ua", "au"):
                        current["illegal"] += 1
                    current["initial"] = given[:1]
                    if fault:
                        current[fault] += 1
                current["cost"] += prices[edit] + (CUT_OFF if fault == "truncated" and edit != "delete" else 0)
                current["audit"].append(edit[0].upper())
                if edit != "delete":
                    current["digest"].update(f"{chr(10) if current['lines'] else ''}{role}:{text}".encode())
                    current["lines"] += 1
            yield _batch(done, batch)
            done.clear()
        close()
        if done:
            yield _batch(done, batch)

    def _batch(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [like.schema.field("conv_id").type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        columns = zip(*done) if done else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", *counts, "audit", "repaired_sha256"])

    return edited.mapInArrow(summarize, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")
