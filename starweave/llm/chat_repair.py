"""Repairing the order of roles in conversations at least cost, and rendering them.

A legal conversation has at most one system turn, first, and then user and assistant in
turn, ending with the assistant. Dynamic programming over these states decides for each turn
whether it stays, joins the turn before it, gets another role, or needs an empty turn in
front of it, so that the sum of the costs is least.

Costs of a stretch of turns form a small matrix from its first to its last state, and
matrices of neighbouring stretches combine. So a conversation of any length is spread over
tasks, and only stretches at the tasks' edges are combined centrally, two for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {number: name for name, number in ROLES.items()}

JOIN, INSERT, RELABEL = 1.0, 2.0, 3.0

#: Empty turns needed between a state and another role; missing pairs cannot be mended.
BETWEEN = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, ASSISTANT): (), (ASSISTANT, USER): (),
}

#: Empty turns that a conversation in each state still needs to end with the assistant.
CLOSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _steps(role: str | None) -> np.ndarray:
    """Least cost to go from each state to each state by a turn of the given role."""
    cost = np.full((4, 4), np.inf)
    for (state, new), empty in BETWEEN.items():
        cost[state, new] = INSERT * len(empty)
    for state in (SYSTEM, USER, ASSISTANT):
        cost[state, state] = JOIN
    for new in (SYSTEM, USER, ASSISTANT):
        cost[:, new] += RELABEL * (ROLES.get(role) != new)
    return cost


_COSTS = {role: _steps(role) for role in (*ROLES, None)}


def _cost(role: str | None) -> np.ndarray:
    return _COSTS.get(role, _COSTS[None])


def stretch_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost from each state before a stretch of turns to each state after it."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _cost(role)[None, :, :]).min(axis=1)
    return total


def cheapest_states(roles: list[str | None], first: int, last: int | None) -> list[int]:
    """States after each turn on the cheapest way from `first` to `last` (None: to an end)."""
    reached, back = np.where(np.arange(4) == first, 0.0, np.inf), []
    for role in roles:
        ways = reached[:, None] + _cost(role)
        back.append(ways.argmin(axis=0))
        reached = ways.min(axis=0)
    if last is None:
        last = int((reached + [INSERT * len(CLOSING[s]) for s in range(4)]).argmin())
    states = [last]
    for step in back[:0:-1]:
        states.append(int(step[states[-1]]))
    return states[::-1]


def _clean(text: str | None) -> str:
    """A turn's text, in which the template's own marks cannot begin or end a turn."""
    return (text or "").replace(OPEN, "<im_start>").replace(CLOSE, "<im_end>")


def render(roles: list[str | None], texts: list[str | None], first: int, last: int | None) -> list[tuple[str, str, str]]:
    """Role, repair and rendered piece of each turn; joined, the pieces are the conversation."""
    out, state = [], first
    states = cheapest_states(roles, first, last)
    for k, (new, role, text) in enumerate(zip(states, roles, texts)):
        joined = state == new
        done = ["relabel"] if ROLES.get(role) != new else []
        piece = ""
        if joined:
            done.append("join")
            piece = "\n\n" + _clean(text)
        else:
            empty = BETWEEN[state, new]
            done += ["insert"] * len(empty)
            piece = "" if state == START else CLOSE + "\n"
            piece += "".join(f"{OPEN}{NAMES[x]}\n{CLOSE}\n" for x in empty) + f"{OPEN}{NAMES[new]}\n{_clean(text)}"
        if k == len(states) - 1 and last is None:
            done += ["close"] * len(CLOSING[new])
            piece += CLOSE + "\n" + "".join(f"{OPEN}{NAMES[x]}\n{CLOSE}\n" for x in CLOSING[new])
        out.append((NAMES[new], " ".join(done) or "keep", piece))
        state = new
    return out


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Consecutive rows of the same conversation."""
    held: dict[str, list] = {}
    for batch in batches:
        rows = batch.to_pydict()
        keys = rows["conv_id"]
        at = 0
        for k in range(1, len(keys) + 1):
            if k == len(keys) or keys[k] != keys[at]:
                part = {c: v[at:k] for c, v in rows.items()}
                if held and held["conv_id"][0] == part["conv_id"][0]:
                    for c in held:
                        held[c] += part[c]
                else:
                    if held:
                        yield held
                    held = part
                at = k
    if held:
        yield held


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations(conv_id, turn, role, text), a row for each turn.

    Returns conv_id, turn, position, role, repair and rendered. Pieces joined by position are
    the conversation in the chat template. repair names what was done: keep, relabel, join
    (with the turn before), insert (an empty turn in front), close (an empty turn behind).
    Rows that repeat a turn follow each other, ordered by role and text. Rows without a
    conv_id form one conversation; unknown roles are relabelled; a null text is empty.
    """
    rows = (turns.select("conv_id", "turn", "role", "text").repartitionByRange("conv_id", "turn", "role", F.xxhash64("text"))
            .sortWithinPartitions("conv_id", "turn", "role", F.xxhash64("text")).withColumn("part", F.spark_partition_id()).checkpoint())

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: list[tuple] = []
        for own in _conversations(batches):
            ends = [*ends[:1], (own["part"][0], own["conv_id"][0], stretch_costs(own["role"]).ravel().tolist())]
        if ends:
            part, conv_id, costs = zip(*ends)
            yield pa.record_batch([pa.array(part, pa.int32()), pa.array(conv_id, pa.int64()), pa.array(costs, pa.list_(pa.float64()))], ["part", "conv_id", "costs"])

    found = rows.select("conv_id", "role", "part").mapInArrow(edges, "part int, conv_id bigint, costs array<double>").collect()
    chains: dict[int | None, list] = {}
    for row in sorted(found, key=lambda r: r["part"]):
        chains.setdefault(row["conv_id"], []).append((row["part"], np.array(row["costs"]).reshape(4, 4)))
    limits: dict[tuple[int, int | None], tuple[int, int | None]] = {}
    for conv_id, chain in chains.items():
        if len(chain) > 1:
            ahead = [np.where(np.arange(4) == START, 0.0, np.inf)]
            for _, costs in chain:
                ahead.append((ahead[-1][:, None] + costs).min(axis=0))
            state = int((ahead[-1] + [INSERT * len(CLOSING[s]) for s in range(4)]).argmin())
            for k in range(len(chain) - 1, -1, -1):
                before = int((ahead[k] + chain[k][1][:, state]).argmin())
                limits[chain[k][0], conv_id] = before, None if k == len(chain) - 1 else state
                state = before

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for own in _conversations(batches):
            part, n = own["part"][0], len(own["turn"])
            role, repair, piece = zip(*render(own["role"], own["text"], *limits.get((part, own["conv_id"][0]), (START, None))))
            yield pa.record_batch([pa.array(own["conv_id"], pa.int64()), pa.array(own["turn"], pa.int64()), pa.array(np.arange(at, at + n) + (part << 40)),
                                   pa.array(role), pa.array(repair), pa.array(piece)], ["conv_id", "turn", "position", "role", "repair", "rendered"])
            at += n

    return rows.mapInArrow(rendered, "conv_id bigint, turn bigint, position bigint, role string, repair string, rendered string")
