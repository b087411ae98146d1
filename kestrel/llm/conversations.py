"""Damaged conversations brought back to turns that alternate, at the least cost.

A conversation is right when it holds an optional system turn and then pairs of a user and
an assistant turn. Each turn can be kept, given the role of user or assistant, or deleted,
and empty turns can be inserted anywhere. Blank and repeated turns have to go; turns that
stop in the middle of a sentence cost extra when they stay.

The cheapest edits are found by iterative-deepening A*: a depth-first search that tries the
edits in the order of their initials and gives up beyond a bound on the cost, which grows
until a path is accepted. So the first accepted path is the answer, also among equally cheap
ones. A table keeps what each failed state is now known to cost at least.

Long conversations are searched in stretches of turns, once for each role that a stretch can
begin and end with, and the cheapest chain of stretches counts. Turns pass through a task in
order and leave it once all chains agree on them, so a conversation is never held whole.

Null ids form a conversation of their own. Null roles and texts count as one space. Turns
come in order of their number, nulls first, then by role and text. An empty table gives an
empty result, other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = r" \t\n\x0B\f\r"
#: Turns of a stretch. The work for a stretch grows with the square of its length.
STRETCH = 16
DELETE, INSERT, RELABEL, CUT_SHORT = 2, 5, 1, 5
USER, ASSISTANT = "user", "assistant"
#: After which role initial ('' at the start) which may follow, and what a turn is relabelled to.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
GIVEN = {"": USER, "s": USER, "u": ASSISTANT, "a": USER}
COMPLETE = ("", "a")

TURNS = ("conv_id bigint, turn bigint, role string, text string, fault string, misplaced boolean, "
         "edit string, cost bigint")
AUDITS = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, repaired_sha256 string")


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first ``fault`` of each turn: blank, duplicate, truncated or none."""
    text = F.coalesce("text", F.lit(" "))
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.expr(f"right(trim(TRAILING '{SPACE}' FROM text), 1)")
    return known.withColumn("nth", F.row_number().over(earlier)).select(
        "conv_id", "turn", "role", "text",
        F.when(last == "", "blank").when(F.col("nth") > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated").alias("fault"))


@lru_cache(maxsize=4096)
def _options(state: str, role: str, fault: str | None) -> list[tuple[str, int, str, int]]:
    """(edit, cost, next state, turns used up) in the order of the edits' initials."""
    given = GIVEN[state][0]
    options = [("D", DELETE, state, 1), ("I", INSERT, given, 0)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_SHORT if fault else 0
        if role and role in FOLLOWS[state]:
            options.append(("K", extra, role, 1))
        options.append(("R", RELABEL + extra, given, 1))
    return options


class Search:
    """The cheapest edits of some ``turns`` (role initial, fault) that end in one of ``goals``.

    Turns are inserted before others, and after the end only where it is the ``last`` stretch.
    What failed states cost at least serves later bounds and later starts.
    """

    def __init__(self, turns: list[tuple[str, str | None]], goals: tuple[str, ...], last: bool):
        self.turns, self.goals, self.last = turns, goals, last
        self.never = (len(turns) + 2) * (DELETE + 2 * INSERT)
        at_least = [0]
        for role, fault in reversed(turns):
            at_least.append(at_least[-1] + (DELETE if fault else int(role not in ("s", "u", "a"))))
        # Nothing leads back to the start or to a system turn
        lost = {"": "sua", "s": "ua"}.get(goals[0], "") if len(goals) == 1 else ""
        self.known = {(at, state): self.never if state and state in lost else cost
                      for at, cost in enumerate(reversed(at_least)) for state in FOLLOWS}
        if not last:
            self.known |= {(len(turns), state): self.never for state in FOLLOWS if state not in goals}

    def find(self, start: str) -> tuple[int, str] | None:
        """(cost, edits) from the role initial before the turns, or None if no edits lead to a goal."""
        while (bound := self.known[0, start]) < self.never:
            edits: list[str] = []
            if self._reach(0, start, bound, edits):
                return bound, "".join(edits)
        return None

    def _reach(self, at: int, state: str, budget: int, edits: list[str]) -> bool:
        known = self.known
        if at < len(self.turns):
            options = _options(state, *self.turns[at])
        elif state in self.goals:
            return True
        else:
            options = [("I", INSERT, GIVEN[state][0], 0)] if self.last else []
        least = self.never
        for edit, cost, following, used in options:
            if cost + known[at + used, following] <= budget:
                edits.append(edit)
                if self._reach(at + used, following, budget - cost, edits):
                    return True
                edits.pop()
            least = min(least, cost + known[at + used, following])
        known[at, state] = least
        return False


def _apply(rows: list[tuple], edits: str, state: str) -> Iterator[tuple[tuple | None, str, str, int]]:
    """(row or None, edit, role, cost) of each edit."""
    left = iter(rows)
    for edit in edits:
        row = None if edit == "I" else next(left)
        role = row[2] if edit in "DK" else GIVEN[state]
        cost = {"D": DELETE, "I": INSERT, "K": 0, "R": RELABEL}[edit]
        if row and edit != "D" and row[4]:
            cost += CUT_SHORT
        if edit != "D":
            state = role[0]
        yield row, edit, role, cost


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns and edits of one conversation, from its turns in order."""
    before = None

    def stretches() -> Iterator[list[tuple]]:
        part: list[tuple] = []
        for row in rows:
            if len(part) == STRETCH:
                yield part
                part = []
            part.append(row)
        yield part

    def emit(part: list[tuple], edits: str, state: str) -> Iterator[tuple]:
        nonlocal before
        for row, edit, role, cost in _apply(part, edits, state):
            if row is None:
                yield conv_id, None, role, "", None, False, edit, cost
            else:
                misplaced = before is not None and before + row[2][:1] not in ("su", "ua", "au")
                before = row[2][:1]
                yield conv_id, row[1], role, row[3], row[4], misplaced, edit, cost

    following = stretches()
    part = next(following)
    conv_id = part[0][0]
    waiting: list[list[tuple]] = []  # stretches on which the chains differ
    chains = {"": (0, [], [""])}  # role initial at the end -> cost, edits per waiting stretch, states before each
    while part is not None:
        after = next(following, None)
        codes = [(row[2][:1], row[4]) for row in part]
        best: dict[str, tuple] = {}
        for goals in [COMPLETE] if after is None else [(state,) for state in FOLLOWS]:
            search = Search(codes, goals, after is None)
            for state, (cost, edits, states) in chains.items():
                found = search.find(state)
                if found:
                    chain = (cost + found[0], [*edits, found[1]], [*states, goals[0]])
                    best[goals[0]] = min(best.get(goals[0], chain), chain, key=lambda c: (c[0], "".join(c[1])))
        chains = best
        waiting.append(part)
        while waiting and len({(edits[0], states[0]) for _, edits, states in chains.values()}) == 1:
            _, edits, states = next(iter(chains.values()))
            yield from emit(waiting.pop(0), edits[0], states[0])
            chains = {state: (cost, edits[1:], states[1:]) for state, (cost, edits, states) in chains.items()}
        part = after


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about ``most`` bytes of text."""
    ready, size = [], 0
    for row in rows:
        ready.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*ready), schema, strict=True)], schema=schema)
            ready, size = [], 0
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*ready), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _arrow(ddl: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with the edit made to each, in order within a partition.

    ``turns`` has conv_id, turn, role and text. Deleted turns (edit D) stay in the result, so
    it shows all that was done; the others are the repaired conversation. ``misplaced`` says
    that a turn could not follow the one before it.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=lambda row: row[0])
        yield from _batches((turn for _, rows in conversations for turn in _repaired(rows)), _arrow(TURNS))

    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return with_faults(turns).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(repair, TURNS)


def audit_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: faults found, cost, edits and a hash.

    ``gaps`` are turn numbers missing between the first and the last. The hash is that of the
    repaired turns as ``role:text`` lines.
    """
    def summarise(rows: Iterator[tuple]) -> tuple:
        numbers, least, most = 0, None, None
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        illegal = total = 0
        audit, digest, first = [], hashlib.sha256(), True
        for conv_id, turn, role, text, fault, misplaced, edit, cost in rows:
            if turn is not None and turn != most:
                numbers, least, most = numbers + 1, turn if least is None else least, turn
            if fault:
                faults[fault] += 1
            illegal, total = illegal + misplaced, total + cost
            audit.append(edit)
            if edit != "D":
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                first = False
        gaps = most - least + 1 - numbers if numbers else 0
        return conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=lambda row: row[0])
        yield from _batches((summarise(rows) for _, rows in conversations), _arrow(AUDITS))

    return repaired.mapInArrow(audit, AUDITS)
