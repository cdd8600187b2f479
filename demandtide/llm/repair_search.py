"""Find the minimum-cost edits that make a sequence of turns well formed, using depth-first branch and bound.

A well-formed sequence is either empty, or an optional system turn followed by one or more user/assistant pairs.
Each turn is encoded as two characters: the initial of its role, and the initial of its fault or ``-``. An *audit*
is the edit script, one letter per edit: Keep, Rerole, Delete, Insert. Cost ties are broken by the audit's ASCII order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Indexed by state, excluding END: the next state for each allowed role initial, and the role an edit would assign.
TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
EXPECTED_ROLE = ("user", "user", "assistant", "user")

VALID_ROLE_PAIRS = ("su", "ua", "au")
OTHER_ROLE, NO_FAULT, BLANK, DUPLICATE, TRUNCATED = "?-bdt"

# A Repair is (cost, audit), compared in that order. A Move is (cost, audit, next state).
Repair = tuple[float, str]
Move = tuple[float, str, int]

INFEASIBLE_REPAIR: Repair = (math.inf, "")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a ``truncated`` turn that is not deleted. Keeping a turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                f"no cost may be negative, and inserting can't be free: {self}"
            )


class RepairSearch:
    """Branch-and-bound search over (position, state) nodes. A move consumes one turn, after any insertions."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        turns = [
            role + fault
            for role in f"sua{OTHER_ROLE}"
            for fault in (NO_FAULT, BLANK, DUPLICATE, TRUNCATED)
        ]
        self._moves = {
            turn: [self._best_moves(turn, state) for state in range(END)]
            for turn in [*turns, None]
        }

    def cheapest(
        self, turns: Sequence[str], entry: int = START, goal: int = END
    ) -> Repair:
        """Return the minimum-cost repair from state ``entry`` to state ``goal``, by default for a whole conversation.

        A greedy pass gives the initial incumbent. A node is pruned if its cost plus the lower bound of its suffix
        can't beat the incumbent, or if it was already reached by a better prefix. Moves are tried in ASCII order,
        so a tie never reopens a node. The incumbent is optimal once the stack is empty.
        """
        steps = [
            self._moves[turn] for turn in ([*turns, None] if goal == END else turns)
        ]
        bounds = self.suffix_bounds(turns)

        def get_moves(position: int, state: int) -> list[Move]:
            if position + 1 == len(steps):
                return [move for move in steps[position][state] if move[2] == goal]
            # START and AFTER_SYSTEM are unreachable from later states.
            return [
                move
                for move in steps[position][state]
                if goal >= AFTER_USER or move[2] <= goal
            ]

        cost, audit, state = 0, "", entry
        for position in range(len(steps)):
            move_cost, edits, state = min(
                get_moves(position, state), default=(*INFEASIBLE_REPAIR, entry)
            )
            cost, audit = cost + move_cost, audit + edits
        incumbent = min((cost, audit), INFEASIBLE_REPAIR)
        best_prefixes = [[INFEASIBLE_REPAIR] * (END + 1) for _ in bounds]

        stack = [(0, entry, 0, "")]
        while stack:
            position, state, cost, audit = stack.pop()
            if (cost + bounds[position], audit) >= incumbent or (
                cost,
                audit,
            ) >= best_prefixes[position][state]:
                continue
            best_prefixes[position][state] = cost, audit
            if position == len(steps):
                incumbent = cost, audit
                continue
            for move_cost, edits, next_state in reversed(get_moves(position, state)):
                stack.append(
                    (position + 1, next_state, cost + move_cost, audit + edits)
                )
        return incumbent

    def suffix_bounds(self, turns: Sequence[str]) -> list[int]:
        """Return a lower bound on the cost of repairing each suffix of ``turns``, valid for any state.

        Each fault contributes its minimum cost. In addition, among the turns that can be kept, an adjacent pair
        with conflicting roles needs an edit, and conflicts that share no turn need one edit each.
        """
        costs, n_positions = self._costs, len(turns) + 2
        fault_costs = {NO_FAULT: 0, TRUNCATED: min(costs.truncated, costs.delete)}
        fault_bounds = [0] * n_positions
        conflict_bounds = [0] * n_positions
        next_position = None
        for position in reversed(range(len(turns))):
            role, fault = turns[position]
            fault_bounds[position] = fault_bounds[position + 1] + fault_costs.get(
                fault, costs.delete
            )
            conflict_bounds[position] = conflict_bounds[position + 1]
            if fault not in fault_costs:
                continue
            if next_position and role + turns[next_position][0] not in VALID_ROLE_PAIRS:
                net_delete_cost = costs.delete - max(
                    fault_costs[fault], fault_costs[turns[next_position][1]]
                )
                repair_cost = (
                    min(costs.insert, costs.rerole, net_delete_cost)
                    + conflict_bounds[next_position + 1]
                )
                conflict_bounds[position] = max(conflict_bounds[position], repair_cost)
            next_position = position
        return [sum(terms) for terms in zip(fault_bounds, conflict_bounds)]

    def _best_moves(self, turn: str | None, state: int) -> list[Move]:
        """Return the best move to each reachable state, in ASCII order. A ``turn`` of None marks the end of input."""
        best_by_state = {
            move[2]: move for move in sorted(self._all_moves(turn, state), reverse=True)
        }
        return sorted(best_by_state.values(), key=lambda move: move[1])

    def _all_moves(self, turn: str | None, state: int) -> Iterator[Move]:
        costs = self._costs
        # A third insertion would lead to the same state as the first.
        for insertions in ("", "I", "II"):
            cost = costs.insert * len(insertions)
            if turn is None:
                if state in (START, AFTER_ASSISTANT):
                    yield cost, insertions, END
            else:
                role, fault = turn
                yield cost + costs.delete, insertions + "D", state
                if fault not in (BLANK, DUPLICATE):
                    cost += costs.truncated * (fault == TRUNCATED)
                    yield cost + costs.rerole, insertions + "R", _state_after_expected_role(
                        state
                    )
                    if role in TRANSITIONS[state]:
                        yield cost, insertions + "K", TRANSITIONS[state][role]
            state = _state_after_expected_role(state)


def replay_edits(
    turns: Sequence[str], audit: str, state: int = START
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each output turn's edit, its index in ``turns`` (None if inserted) and its new role (None if kept)."""
    index = 0
    for edit in audit:
        if edit == "K":
            yield edit, index, None
            state = TRANSITIONS[state][turns[index][0]]
        elif edit != "D":
            yield edit, index if edit == "R" else None, EXPECTED_ROLE[state]
            state = _state_after_expected_role(state)
        index += edit != "I"


def find_best_boundary_states(
    chunks: Sequence[Sequence[tuple[int, int, int]]],
) -> Iterator[tuple[int, int]]:
    """Yield the entry and goal states of each chunk in a conversation's optimal repair.

    Each chunk lists its ``(entry, goal, cost)`` options in audit order. No audit is a prefix of another, so
    the first option that achieves the minimum total cost also gives the lexicographically smallest audit.
    """
    cost_to_go = [{END: 0}]
    for options in reversed(chunks):
        totals = sorted(
            (
                (cost + cost_to_go[-1][goal], entry)
                for entry, goal, cost in options
                if goal in cost_to_go[-1]
            )
        )
        cost_to_go.append({entry: total for total, entry in reversed(totals)})
    state = START
    for options in chunks:
        min_cost = cost_to_go.pop()[state]
        best_goals = (
            goal
            for entry, goal, cost in options
            if entry == state and cost_to_go[-1].get(goal) == min_cost - cost
        )
        yield state, (state := next(best_goals))


def _state_after_expected_role(state: int) -> int:
    return TRANSITIONS[state][EXPECTED_ROLE[state][0]]
