"""Repair the turn structure of conversations with as few edits as possible.

A repaired conversation has an optional system turn, then user and assistant in
turns, ending with the assistant. Each turn is kept (K), given the other
speaker's role (R) or deleted (D), and empty turns are inserted (I). Blank and
repeated turns must go. Of all cheapest ways, the one whose edits spell the
least string counts.

The cheapest edits follow from a Viterbi search over four states. It runs
backwards in chunks of a conversation, all at once: each chunk first supposes
that the conversation ends behind it. Where the costs that the next chunk
really hands over differ from that by more than a constant, the chunk is done
again, until none is left. Constants don't matter, as they change no choice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.operators.prefix import running_totals
from lexiforge.session import stored

#: Turns of a conversation that are searched as one chunk.
CHUNK_TURNS = 256

#: Chunks that a task searches side by side.
CHUNKS = 2048

#: Cost of each edit, and of a turn that stays although it breaks off.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
BROKEN = 3

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
#: State after the turn that must come next, and that turn's initial.
_NEXT, _EXPECTED = np.array([2, 2, 3, 2]), "uuau"
#: State after a kept turn, by its initial; -1 where it can't stand.
_KEPT = {"s": [1, -1, -1, -1], "u": [2, 2, -1, 2], "a": [-1, -1, 3, -1], "o": [-1, -1, -1, -1], "x": [-1, -1, -1, -1]}
_KEPT_BY_CODE = np.full((256, 4), -1)
for _initial, _states in _KEPT.items():
    _KEPT_BY_CODE[ord(_initial)] = _KEPT_BY_CODE[ord(_initial.upper())] = _states
#: Cost of ending a conversation in each state.
_END = np.array([0, 6, 3, 0])
_FAR = 1 << 40
_D, _I, _K, _R = range(4)  # in the order of their letters


def faults(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Turns in their order with what is wrong with each.

    Columns: id, place (from 0), turn, role, text, copies and fault, which is
    the first that holds of blank, duplicate (of an earlier turn's role and
    text) and truncated (no closing mark at the end), or null. Turns are
    ordered by turn number, nulls first, then role and text. Rows equal in all
    share a place; the fault is that of the first, and the other copies are
    duplicates. A null role or text reads as one space. Rows without an id are left out.
    """
    plain = lambda c: F.coalesce(turns[c].cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(turns[id_column].alias("id"), turns["turn"].cast("long").alias("turn"), plain("role"), plain("text")).where("id is not null")
    rows = rows.groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.select("*", F.md5(F.concat_ws("\0", "role", "text")).alias("said"), F.coalesce("turn", F.lit(-(1 << 63))).alias("_turn"))
    rows = stored(running_totals(rows, ["_turn", "role", "text"], {"turns": F.lit(1)}, scope=["id"]), "turns")
    first = rows.groupBy("id", "said").agg(F.min("before_turns").alias("first"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    closed = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, "blank").when(F.col("before_turns") > F.col("first"), "duplicate").when(~closed, "truncated")
    return rows.join(first, ["id", "said"]).select("id", F.col("before_turns").alias("place"), "turn", "role", "text", "copies", fault.alias("fault"))


def edits(found: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The least of the cheapest edits that repair each conversation, from the result of faults().

    One row for each edit, ordered by id, place and step: id, place, step,
    edit, turn, role, text, fault and copies. role and text are those after
    the edit, but a deleted turn's own. An inserted turn has no number, an empty text and
    the place of the turn it precedes. copies is 1 but where copies of a turn are deleted together.
    """
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    chunk = F.floor(F.col("place") / chunk_turns).cast("long")
    chunks = found.groupBy("id", chunk.alias("chunk")).agg(F.array_join(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).getField("code"), "").alias("codes"))
    chunks = _converged(chunks)
    steps = chunks.join(_starts(chunks), ["id", "chunk"]).mapInArrow(_traced, _schema(chunks, "chunk long, at int, edits string, roles string"))
    steps = steps.select("id", (F.col("chunk") * chunk_turns + F.col("at")).alias("place"), F.posexplode(F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("new")))).select("id", "place", F.col("pos").alias("step"), "col.*")
    role = F.when(F.col("new") == "u", "user").when(F.col("new") == "a", "assistant").otherwise(F.col("role"))
    inserted = F.col("edit") == "I"
    unless = lambda c: F.when(~inserted, F.col(c)).alias(c)
    rows = steps.join(found, ["id", "place"], "left")
    copies = F.when(~inserted & (F.col("copies") > 1), F.col("copies")).otherwise(1)
    one = rows.select("id", "place", "step", "edit", unless("turn"), role.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"), unless("fault"), F.when(F.col("edit") == "D", copies).otherwise(1).alias("copies"), copies.alias("all"), F.col("role").alias("own"))
    # A turn stays once; its other copies go.
    again = one.where((F.col("edit") != "D") & (F.col("all") > 1))
    again = again.select("id", "place", (F.col("step") + 1).alias("step"), F.lit("D").alias("edit"), "turn", F.col("own").alias("role"), "text", F.lit("duplicate").alias("fault"), (F.col("all") - 1).alias("copies"))
    return one.drop("all", "own").unionByName(again)


def report(turns: DataFrame, id_column: str = "conv_id", chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Faults, cost and cheapest repair of each conversation.

    Columns: the id, gaps (missing turn numbers), the numbers of blank,
    duplicate and truncated turns, illegal (neighbours whose roles can't follow
    each other), cost, audit (the edits' letters) and repaired (role:text lines).
    """
    found = stored(faults(turns, id_column), "turn-faults")
    many = lambda fault: F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0))
    once = F.when(F.col("fault") == "truncated", 1).otherwise(0)
    extra = F.when(F.col("fault").isNull() | (F.col("fault") == "truncated"), F.col("copies") - 1).otherwise(0)
    initial = F.substring("role", 1, 1)
    before = found.select("id", (F.col("place") + 1).alias("place"), initial.alias("before"))
    odd = ~F.concat("before", initial).isin("su", "ua", "au")
    counts = found.join(before, ["id", "place"], "left").groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"),
        many("blank").alias("blank"), (many("duplicate") + F.sum(extra)).alias("duplicate"), F.sum(once).alias("truncated"),
        (F.sum(F.when(odd, 1).otherwise(0)) + F.sum(F.col("copies") - 1)).alias("illegal"),
    )
    numbers = found.where("turn is not null").select("id", "turn").distinct().groupBy("id").agg(F.count("*").alias("numbers"))
    broken = (F.col("fault") == "truncated") & (F.col("edit") != "D")
    price = F.element_at(F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair]), F.col("edit"))
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    # One value for a whole conversation takes its whole text, in order.
    in_order = lambda value: F.array_sort(F.collect_list(F.when(value.isNotNull(), F.struct("place", "step", value.alias("value"))))).getField("value")
    repaired = edits(found, chunk_turns).groupBy("id").agg(
        F.sum(price * F.col("copies") + F.when(broken, BROKEN).otherwise(0)).alias("cost"),
        F.array_join(in_order(F.expr("repeat(edit, cast(copies as int))")), "").alias("audit"),
        F.array_join(in_order(line), "\n").alias("repaired"),
    )
    gaps = (F.col("span") - F.coalesce("numbers", F.lit(0))).alias("gaps")
    whole = counts.join(numbers, "id", "left").join(repaired, "id")
    return whole.select(F.col("id").alias(id_column), gaps, "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")


def _schema(chunks: DataFrame, rest: str) -> str:
    return f"id {chunks.schema['id'].dataType.simpleString()}, {rest}"


def _converged(chunks: DataFrame) -> DataFrame:
    """Add to each chunk the costs behind it (up to a constant) and the state in which each starting state leaves it."""
    end = F.array(*[F.lit(int(c)) for c in _END]).cast("array<long>")
    schema = _schema(chunks, "chunk long, codes string, behind array<long>, before array<long>, leaves array<long>, redone boolean")
    solved = stored(chunks.select("id", "chunk", "codes", end.alias("behind")).mapInArrow(_searched, schema), "turn-chunks")
    while True:
        handed = solved.select("id", (F.col("chunk") - 1).alias("chunk"), F.col("before").alias("handed"))
        held = solved.join(handed, ["id", "chunk"], "left").withColumn("redone", F.coalesce(F.col("handed") != F.col("behind"), F.lit(False)))
        wrong = held.where("redone").select("id", "chunk", "codes", F.col("handed").alias("behind"))
        if wrong.isEmpty():
            return solved
        solved = stored(held.where("not redone").select(solved.columns).unionByName(wrong.mapInArrow(_searched, schema)), "turn-chunks")


def _starts(chunks: DataFrame) -> DataFrame:
    """State in which each chunk starts, and whether it is the last: a few bytes for each chunk, in order."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, starts, last = [], [], [], []
            for row, leaves in enumerate(batch.column("leaves").to_pylist()):
                state = 0
                for number, part in enumerate(leaves):
                    ids.append(row), numbers.append(number), starts.append(state), last.append(number == len(leaves) - 1)
                    state = part["leaves"][state]
            yield pa.record_batch([batch.column("id").take(pa.array(ids, pa.int64())), pa.array(numbers, pa.int64()), pa.array(starts, pa.int64()), pa.array(last, pa.bool_())], names=["id", "chunk", "start", "last"])

    leaves = chunks.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("chunk", "leaves"))).alias("leaves"))
    return leaves.mapInArrow(task, _schema(chunks, "chunk long, start long, last boolean"))


def _codes(column: pa.Array) -> np.ndarray:
    """One row of character codes for each chunk, with zeros behind the shorter ones."""
    codes = column.cast(pa.binary()).to_pylist()
    width = max(map(len, codes))
    return np.frombuffer(b"".join(c.ljust(width, b"\0") for c in codes), np.uint8).reshape(len(codes), width)


def search(codes: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Costs before each chunk by state, and the least cheapest edit for each turn and state.

    codes holds each turn's initial, as a capital if the turn breaks off, x if it must go, 0 for none.
    """
    cost, edit = behind.copy(), np.zeros((*codes.shape, 4), np.uint8)
    for t in range(codes.shape[1] - 1, -1, -1):
        code = codes[:, t, None]
        broken, free = BROKEN * ((code >= 65) & (code <= 90)), code != ord("x")
        kept = _KEPT_BY_CODE[codes[:, t]]
        delete = COSTS["D"] + cost
        keep = np.where(free & (kept >= 0), COSTS["K"] + broken + np.take_along_axis(cost, kept.clip(0), 1), _FAR)
        rerole = np.where(free, COSTS["R"] + broken + cost[:, _NEXT], _FAR)
        direct = np.minimum(np.minimum(delete, keep), rerole)
        # After two insertions the states repeat.
        best = np.minimum(np.minimum(direct, COSTS["I"] + direct[:, _NEXT]), 2 * COSTS["I"] + direct[:, _NEXT[_NEXT]])
        edit[:, t] = np.select([delete == best, COSTS["I"] + best[:, _NEXT] == best, keep == best], [_D, _I, _K], _R)
        cost = np.where(code > 0, best, cost)
    return cost, edit


def trace(codes: np.ndarray, edit: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Follow the edits from each chunk's state: state before each turn, insertions before it, its edit, and the state behind the chunk."""
    rows, before, inserted, chosen = np.arange(len(codes)), np.zeros(codes.shape, np.uint8), np.zeros(codes.shape, np.uint8), np.zeros(codes.shape, np.uint8)
    for t in range(codes.shape[1]):
        before[:, t], there = state, codes[:, t] > 0
        for _ in range(2):
            insert = there & (edit[rows, t, state] == _I)
            inserted[:, t] += insert
            state = np.where(insert, _NEXT[state], state)
        chosen[:, t] = now = edit[rows, t, state]
        state = np.where(there & (now == _K), _KEPT_BY_CODE[codes[:, t], state], np.where(there & (now == _R), _NEXT[state], state))
    return before, inserted, chosen, state


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNKS):
            piece = batch.slice(start, CHUNKS)
            yield piece, _codes(piece.column("codes")), piece.column("behind").flatten().to_numpy().reshape(-1, 4)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, 4, dtype=np.int32), values.astype(np.int64).ravel())


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, codes, behind in _pieces(batches):
        cost, edit = search(codes, behind)
        leaves = np.stack([trace(codes, edit, np.full(len(codes), state))[3] for state in range(4)], axis=1)
        columns = [piece.column(c) for c in ("id", "chunk", "codes", "behind")] + [_lists(cost - cost.min(axis=1, keepdims=True)), _lists(leaves), pa.array(np.ones(len(codes), bool))]
        yield pa.record_batch(columns, names=["id", "chunk", "codes", "behind", "before", "leaves", "redone"])


def _spelled(state: int, inserted: int, edit: int) -> tuple[str, str]:
    """Letters of insertions and the edit behind them, with the initial of each new role."""
    roles = ""
    for _ in range(inserted):
        roles, state = roles + _EXPECTED[state], _NEXT[state]
    return "I" * inserted + "DIKR"[edit], roles + (_EXPECTED[state] if edit == _R else "-")


#: By state before, insertions and edit.
_SPELLED = [_spelled(state, inserted, edit) for state in range(4) for inserted in range(3) for edit in range(4)]
_EDITS, _ROLES = (pa.array([pair[k] for pair in _SPELLED]) for k in (0, 1))
#: Insertions that end a conversation in each state.
_ENDINGS = {1: ("II", "ua"), 2: ("I", "a")}


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and new roles of each turn, and of the end of each conversation."""
    names = ["id", "chunk", "at", "edits", "roles"]
    for piece, codes, behind in _pieces(batches):
        before, inserted, chosen, state = trace(codes, search(codes, behind)[1], piece.column("start").to_numpy())
        row, at = np.nonzero(codes)
        spelled = (before * 12 + inserted * 4 + chosen)[row, at]
        yield pa.record_batch([piece.column("id").take(pa.array(row)), piece.column("chunk").take(pa.array(row)), at.astype(np.int32), _EDITS.take(pa.array(spelled)), _ROLES.take(pa.array(spelled))], names=names)
        ending = np.flatnonzero(piece.column("last").to_numpy(zero_copy_only=False) & np.isin(state, list(_ENDINGS)))
        added = [_ENDINGS[s] for s in state[ending].tolist()]
        behind_last = (codes[ending] > 0).sum(axis=1).astype(np.int32)
        yield pa.record_batch([piece.column("id").take(pa.array(ending)), piece.column("chunk").take(pa.array(ending)), behind_last, pa.array([a[0] for a in added], pa.string()), pa.array([a[1] for a in added], pa.string())], names=names)
