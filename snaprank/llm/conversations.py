"""Repairing the turn structure of conversations with the fewest and smallest edits.

A sound conversation has an optional system turn and then user and assistant
turns in alternation.  Edits keep a turn, give it the other role, delete it or
insert an empty one; each has a cost, and the cheapest edits are found for the
conversation as a whole.  Their initials, in order, are its audit: of several
cheapest ones the alphabetically least is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaprank.llm.shared import BLANKS, stored

# What has been written so far decides what may follow: nothing yet, a system
# turn, a user turn, an assistant turn.  The last and the first may be the end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ANSWER = (USER, USER, ASSISTANT, USER)  # the turn that may always follow
AFTER = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
CHANGE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Edits in the order of their initials; the end of an audit comes before all.
STOP, EDITS = 0, " DIKR"
INITIALS = "sua"
FINE, CUT, GONE = range(3)  # sound, truncated, to be deleted (blank or repeated)
BATCH_ROWS = 200_000
NONE = 1 << 20


class Costs:
    """The least cost from every point of a conversation to its end.

    Costs are found from the last turn back.  Costs of the four states differ by
    a few units only, so few vectors of differences occur: each step from one
    to another is worked out once and then looked up.
    """

    def __init__(self):
        self.vectors: list[tuple[int, ...]] = []
        self.known: dict[tuple[int, ...], int] = {}
        self.steps: dict[tuple[int, int], tuple[int, int, int]] = {}
        self.targets: list[list[list[int]]] = []  # by step, state and edit; -1: no cheapest edit
        self.last = self._add([0 if s in (NOTHING, ASSISTANT) else NONE for s in range(4)], [[-1] * 5 for _ in range(4)], end=True)

    def _add(self, base: list[int], found: list[list[int]], end: bool = False) -> tuple[int, int, int]:
        """Allow insertions before what comes next, and keep the cheapest edits only."""
        best = list(base)
        for state in (USER, ASSISTANT, NOTHING, SYSTEM):
            best[state] = min(best[state], INSERT + best[ANSWER[state]], 2 * INSERT + best[ANSWER[ANSWER[state]]])
        for state in range(4):
            if best[state] == INSERT + best[ANSWER[state]]:
                found[state][EDITS.index("I")] = ANSWER[state]
            if end and best[state] == base[state]:
                found[state][STOP] = state
        least = min(best)
        vector = tuple(b - least for b in best)
        if vector not in self.known:
            self.known[vector] = len(self.vectors)
            self.vectors.append(vector)
        self.targets.append(found)
        return self.known[vector], len(self.targets) - 1, least

    def step(self, after: int, code: int) -> tuple[int, int, int]:
        """The vector before a turn of `code`, the number of the step, and the cost that all states share."""
        initial, fault = divmod(code, 3)
        then, base, options = self.vectors[after], [], []
        for state in range(4):
            cost = {"D": (DELETE + then[state], state)}
            if fault != GONE:
                more = TRUNCATED if fault == CUT else 0
                cost["R"] = CHANGE + more + then[ANSWER[state]], ANSWER[state]
                kept = AFTER[state].get(INITIALS[initial:initial + 1])
                if kept is not None:
                    cost["K"] = more + then[kept], kept
            base.append(min(c for c, _ in cost.values()))
            options.append(cost)
        found = [[-1] * 5 for _ in range(4)]
        result = self._add(base, found)
        vector, _, least = result
        for state, cost in enumerate(options):
            for edit, (c, target) in cost.items():
                if c == self.vectors[vector][state] + least:
                    found[state][EDITS.index(edit)] = target
        return result

    def backwards(self, codes: bytes) -> tuple[list[int], int]:
        """The step taken at each turn and at the end, and the cost of the whole conversation."""
        vector, step, total = self.last
        taken = [step]
        for code in reversed(codes):
            if (vector, code) not in self.steps:
                self.steps[vector, code] = self.step(vector, code)
            vector, step, more = self.steps[vector, code]
            taken.append(step)
            total += more
        return taken[::-1], total + self.vectors[vector][NOTHING]


def least_audits(steps: np.ndarray, starts: np.ndarray, targets: np.ndarray) -> list[str]:
    """The least audit from each of `starts` on.

    The nodes are the four states at every point of `steps`, linked by the
    cheapest edits.  Nodes are ranked by their least audits of one edit, then of
    two, four and so on: the rank of the first half and that of the node which
    it leads to rank the whole.  With all audits ranked, each node takes the
    edit whose initial and whose target rank least; the paths are then read off
    by doubling the pointers again.
    """
    states = targets[steps]  # point, state, edit
    end = 4 * len(steps)
    edit = np.arange(5)
    moves = (edit != EDITS.index("I")) & (edit != STOP)
    to = 4 * (np.arange(len(steps))[:, None, None] + moves) + states
    to = np.where(states < 0, -1, np.where(edit == STOP, end, to)).reshape(end, 5)
    live = (to >= 0).any(axis=1)

    first = np.append(np.argmax(to >= 0, axis=1), STOP)
    rank = np.where(np.append(live, True), first, len(EDITS))
    jump = np.append(np.where(live, to[np.arange(end), first[:-1]], end), end)
    while (jump != end).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]

    order = np.where(to >= 0, edit * (rank.max() + 1) + rank[to], np.iinfo(np.int64).max)
    taken = np.append(order.argmin(axis=1), STOP)
    jump = np.append(np.where(live, to[np.arange(end), taken[:-1]], end), end)
    nodes, owner, place, length = 4 * starts + NOTHING, np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64), 1
    while True:
        later = jump[nodes]
        on = later != end
        if not on.any():
            break
        nodes, owner = np.concatenate([nodes, later[on]]), np.concatenate([owner, owner[on]])
        place = np.concatenate([place, place[on] + length])
        jump, length = jump[jump], 2 * length
    initials = np.frombuffer(EDITS.encode(), np.uint8)[taken[nodes]][np.lexsort([place, owner])].tobytes().decode()
    ends = np.cumsum(np.bincount(owner, minlength=len(starts)))
    return [initials[a:b].rstrip() for a, b in zip([0, *ends[:-1]], ends)]


def in_order(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts as one space, and what orders them: `said`, a digest of role and text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat_ws("\n", role, text))).alias("said"))


def audits(turns: DataFrame) -> DataFrame:
    """The faults of each conversation in `turns` (conv_id, turn, role, text) and its cheapest repair.

    Turns are taken by number, those without one first; turns that share a
    number stand in a fixed order, equal ones side by side.  A null role or text
    is one space.  The first fault of a turn counts: blank, duplicate (an earlier
    turn has its role and text) or truncated (no full stop, exclamation or
    question mark at its end).  Blank and duplicate turns must go; others that
    stay although truncated cost 3.  Keeping costs 0, a change of role 3, a
    deletion 4 and an insertion 3.

    Returns conv_id, gaps (numbers missing between the first and the last),
    blank, duplicate, truncated, illegal (neighbours whose roles can't follow
    each other), cost and audit.  A null conv_id is a conversation.  What is kept
    of a turn while its conversation is audited takes about 200 bytes.
    """
    ordered = in_order(turns)
    blanks = BLANKS[:-1]
    last = F.regexp_extract("text", f"([^{blanks[1:]}){blanks}*$", 1)
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    facts = ordered.select("conv_id", "turn", "said", (last == "").alias("blank"), last.isin(".", "!", "?").alias("whole"),
                           F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial - 1).alias("initial"))
    same = Window.partitionBy("conv_id", "said").orderBy("turn")
    fault = (F.when(F.col("blank"), 3).when(F.col("copy") > 1, 2).when(~F.col("whole"), 1).otherwise(0))
    marked = facts.withColumn("copy", F.row_number().over(same)).select("conv_id", "turn", "said", "initial", fault.alias("fault"))

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        costs = Costs()

        def found(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
            initial, fault = rows["initial"].to_numpy(), rows["fault"].to_numpy()
            ends = np.append(starts[1:], len(rows))
            codes = (3 * initial + np.array([FINE, CUT, GONE, GONE])[fault]).astype(np.uint8).tobytes()
            done = [costs.backwards(codes[a:b]) for a, b in zip(starts, ends)]
            steps = np.concatenate([s for s, _ in done])
            after = np.ones(len(rows), dtype=bool)
            after[starts] = False
            pairs = np.append(0, initial[:-1] * 4 + initial[1:])
            turn = rows["turn"].astype("Int64")
            new = (turn.notna() & (~after | turn.ne(turn.shift()).fillna(True))).to_numpy(dtype=bool)
            known = turn.groupby(np.cumsum(~after))
            span = (known.max() - known.min() + 1).fillna(0).to_numpy(dtype=np.int64)
            return pd.DataFrame({
                "conv_id": rows["conv_id"].iloc[starts].to_numpy(), "gaps": span - np.add.reduceat(new, starts, dtype=np.int64),
                **{name: np.add.reduceat(fault == n, starts, dtype=np.int64)
                   for n, name in ((3, "blank"), (2, "duplicate"), (1, "truncated"))},
                "illegal": np.add.reduceat(after & ~np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]), starts, dtype=np.int64),
                "cost": [c for _, c in done],
                "audit": least_audits(steps, starts + np.arange(len(starts)), np.array(costs.targets))})

        def cut(rows: pd.DataFrame) -> np.ndarray:
            """Where the conversations begin."""
            ids = rows["conv_id"].astype("Int64")
            new = ids.ne(ids.shift()).fillna(False).to_numpy(dtype=bool) | (ids.isna() != ids.isna().shift()).to_numpy(dtype=bool)
            return np.union1d([0], np.flatnonzero(new))

        held, size, enough = [], 0, BATCH_ROWS
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= enough:
                rows = pd.concat(held, ignore_index=True)
                starts = cut(rows)
                if len(starts) > 1:  # the last one may go on in the next batch
                    yield found(rows.iloc[:starts[-1]], starts[:-1])
                    rows = rows.iloc[starts[-1]:].reset_index(drop=True)
                held, size = [rows], len(rows)
                enough = max(BATCH_ROWS, 2 * size)
        if size:
            rows = pd.concat(held, ignore_index=True)
            yield found(rows, cut(rows))

    kinds = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said")
            .mapInPandas(audited, f"conv_id {dict(turns.dtypes)['conv_id']}, {kinds}"))


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit, role and text.

    `found` has the conv_id and audit of `audits(turns)`.  Each conversation's
    audit comes before its turns in the sorted stream, which is edited as it
    passes: no conversation is held as a whole.
    """
    ordered = in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = found.select("conv_id", *(F.lit(None).cast(t).alias(c) for c, t in ordered.dtypes if c not in ("conv_id", "audit")), "audit")
    stream = heads.unionByName(ordered).withColumn("body", F.col("audit").isNull())

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, audit, at, place, state = None, "", 0, 0, NOTHING
        for batch in batches:
            rows = []

            def insertions() -> None:
                nonlocal at, place, state
                while audit[at:at + 1] == "I":
                    state = ANSWER[state]
                    rows.append((own, place, "I", ROLES[state], ""))
                    at, place = at + 1, place + 1

            for conv, role, text, new, body in zip(*(batch[c] for c in ("conv_id", "role", "text", "audit", "body"))):
                if not body:
                    insertions()
                    own, audit, at, place, state = None if pd.isna(conv) else int(conv), new, 0, 0, NOTHING
                    continue
                insertions()
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = ANSWER[state] if edit == "R" else AFTER[state][role[0]]
                    rows.append((own, place, edit, ROLES[state] if edit == "R" else role, text))
                    place += 1
            if at < len(audit) and not audit[at:].strip("I"):
                # Only insertions are left, so no further turn belongs to this audit.
                insertions()
            frame = pd.DataFrame(rows, columns=["conv_id", "place", "edit", "role", "text"])
            yield frame.astype({"conv_id": "Int64"})

    return (stream.repartition("conv_id").sortWithinPartitions("conv_id", "body", "turn", "said")
            .select("conv_id", "role", "text", "audit", "body")
            .mapInPandas(edited, f"conv_id {dict(turns.dtypes)['conv_id']}, place long, edit string, role string, text string"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation in `turns` (conv_id, place, role, text), written
    as lines `role:text`: conv_id and sha256.  Texts are hashed as they pass."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, held = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv = None if pd.isna(conv) else int(conv)
                line = f"{role}:{text}".encode()
                if held is None or conv != own:
                    if held is not None:
                        done.append((own, held.hexdigest()))
                    own, held = conv, hashlib.sha256(line)
                else:
                    held.update(b"\n" + line)
            yield pd.DataFrame(done, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})
        if held is not None:
            yield pd.DataFrame([(own, held.hexdigest())], columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
            .mapInPandas(hashed, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `audits` of all conversations, stored, and their `repaired` turns."""
    found = stored(audits(turns), "audits")
    return found, repaired(turns, found)
