"""Minimum-cost repair of chat role sequences using the Viterbi algorithm.

A valid conversation is an optional system message followed by alternating user and assistant
messages, ending with the assistant. A tool message may appear between two assistant messages. The
automaton's state is the role of the last message.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

START, SYSTEM, USER, ASSISTANT, TOOL = STATES = (
    "start",
    "system",
    "user",
    "assistant",
    "tool",
)
NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
FINAL_STATE = ASSISTANT


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair. Relabeling costs most because it reassigns a message's speaker."""

    merge: int = 2
    insert: int = 3
    relabel: int = 6
    label_unknown: int = 1


@dataclass(frozen=True)
class RepairStep:
    """The repair for one turn: empty messages to prepend, its role, and whether it is merged."""

    inserted: tuple[str, ...]
    role: str
    merged: bool
    cost: float


@lru_cache(maxsize=1024)
def repair(
    roles: tuple[str | None, ...],
    costs: RepairCosts,
    entry: str = START,
    leave: str | None = None,
) -> tuple[RepairStep, ...]:
    """Return the minimum-cost repair steps from state `entry` to state `leave`.

    If `leave` is None, use the state with the lowest total cost, including closing messages.
    Unknown roles are passed as None. Ties are broken by the order of `STATES`.
    """
    path_costs, backpointers = _viterbi_forward(roles, costs, entry)
    states = _backtrack(backpointers, leave or _best_final_state(path_costs, costs))
    return tuple(
        _cheapest_repair_step(*transition, costs)
        for transition in zip(states, roles, states[1:])
    )


def closing_roles(state: str) -> tuple[str, ...]:
    """Return the roles of the empty messages needed to reach the final state."""
    return () if state == FINAL_STATE else _shortest_role_path(state, FINAL_STATE)


def compute_transition_costs(
    roles: Sequence[str | None], costs: RepairCosts
) -> list[list[float]]:
    """Return the minimum cost of a chunk of turns by entry state (row) and exit state (column).

    A fractional tie-breaker ranks equal-cost paths into a state the same way `repair` does, so
    splitting a conversation into chunks does not change how ties are resolved.
    """
    forward_passes = [_viterbi_forward(roles, costs, entry) for entry in STATES]
    cost_matrix = [list(path_costs.values()) for path_costs, _ in forward_passes]
    for column, leave in enumerate(STATES):
        paths = [
            [*map(STATES.index, _backtrack(backpointers, leave)[::-1])]
            for _, backpointers in forward_passes
        ]
        for row, path in zip(cost_matrix, paths):
            row[column] += sorted(paths).index(path) / len(STATES)
    return cost_matrix


def find_boundary_states(
    cost_matrices: Sequence[list[list[float]]], costs: RepairCosts
) -> list[str]:
    """Return the states before, between and after the chunks on the minimum-cost path."""
    path_costs = _initial_costs(START)
    backpointers = []
    for cost_matrix in cost_matrices:
        path_costs, predecessors = _viterbi_step(path_costs, cost_matrix)
        backpointers.append(predecessors)
    return _backtrack(backpointers, _best_final_state(path_costs, costs))


def _backtrack(backpointers: Sequence[dict[str, str]], end_state: str) -> list[str]:
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return states[::-1]


def _viterbi_forward(
    roles: Sequence[str | None], costs: RepairCosts, entry: str
) -> tuple[dict[str, float], list[dict[str, str]]]:
    """Return the minimum cost of reaching each state, and the backpointers for each turn."""
    path_costs = _initial_costs(entry)
    backpointers = []
    for role in roles:
        path_costs, predecessors = _viterbi_step(
            path_costs, _turn_cost_matrix(role, costs)
        )
        backpointers.append(predecessors)
    return path_costs, backpointers


def _viterbi_step(
    path_costs: dict[str, float], cost_matrix: list[list[float]]
) -> tuple[dict[str, float], dict[str, str]]:
    next_costs, predecessors = {}, {}
    for state, column in zip(STATES, zip(*cost_matrix)):
        candidate_costs = [
            path_costs[before] + cost for before, cost in zip(STATES, column)
        ]
        predecessors[state] = STATES[candidate_costs.index(min(candidate_costs))]
        _, next_costs[state] = math.modf(min(candidate_costs))
    return next_costs, predecessors


def _initial_costs(state: str) -> dict[str, float]:
    return {candidate: 0.0 if candidate == state else math.inf for candidate in STATES}


def _best_final_state(path_costs: dict[str, float], costs: RepairCosts) -> str:
    return min(
        STATES,
        key=lambda state: path_costs[state] + costs.insert * len(closing_roles(state)),
    )


@cache
def _turn_cost_matrix(role: str | None, costs: RepairCosts) -> list[list[float]]:
    return [
        [_cheapest_repair_step(before, role, after, costs).cost for after in STATES]
        for before in STATES
    ]


@cache
def _cheapest_repair_step(
    before: str, role: str | None, after: str, costs: RepairCosts
) -> RepairStep:
    """Return the minimum-cost repair for a turn that transitions from `before` to `after`."""
    label_cost = 0 if role == after else costs.relabel if role else costs.label_unknown
    candidates = [RepairStep((), after, False, math.inf)]
    if before == after != START:
        candidates.append(RepairStep((), after, True, label_cost + costs.merge))
    if path := _shortest_role_path(before, after):
        candidates.append(
            RepairStep(
                path[:-1], after, False, label_cost + costs.insert * (len(path) - 1)
            )
        )
    return min(candidates, key=lambda step: step.cost)


@cache
def _shortest_role_path(state: str, goal: str) -> tuple[str, ...]:
    """Return the shortest role sequence after `state` that ends in `goal`, or () if unreachable."""
    paths = [(role,) for role in NEXT_ROLES[state]]
    for path in paths:
        if path[-1] == goal:
            return path
        paths += [(*path, role) for role in NEXT_ROLES[path[-1]] if role not in path]
    return ()
