"""Find the minimum-cost edits that make a sequence of chat turns valid, using iterative-deepening A* (Korf, 1985).

Each row is encoded as one character: `s`, `u` or `a` for its role's initial, `o` for any other role, the same in upper
case if its text is truncated, or `-` if it must be deleted. An edit script has one letter per edit: Delete, Insert,
Keep or Rerole. The resulting roles must match `(s?(ua)+)?`.
"""

from collections.abc import Iterator
from math import inf

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
MUST_DELETE = "-"

# Grammar states, named after the last role consumed.
STATES = NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ACCEPTING_STATES = (NOTHING, ASSISTANT)
_TRANSITIONS = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}


def get_next_state(state: int, edit: str, row: str = "") -> int | None:
    """Return the state after an edit, or None if the grammar forbids it. Insert and Rerole use the expected role."""
    if edit == "D":
        return state
    if edit == "K":
        return _TRANSITIONS.get((state, row.lower()))
    return ASSISTANT if state == USER else USER


def find_min_cost_script(
    rows: str, entry: int = NOTHING, goal: int | None = None
) -> tuple[int, str] | None:
    """Return `(cost, script)` for the minimum-cost edit script from state `entry`, or None if there is none.

    Without a `goal`, the script completes the conversation. With one, it ends in that state right after the last
    row and defers any trailing insertions to the rows that follow. Ties go to the first script in ASCII order.

    Each pass is a cost-bounded depth-first search in ASCII order. The bound increases only as much as the failed
    pass proved necessary, so the first script found is optimal.
    """
    lower_bounds = _compute_lower_bounds(rows, goal)
    while (bound := lower_bounds[0][entry]) < inf:
        script = _search_within_bound(bound, rows, entry, goal, lower_bounds)
        if script is not None:
            return bound, script
    return None


def _search_within_bound(
    bound: int, rows: str, entry: int, goal: int | None, lower_bounds: list[list[float]]
) -> str | None:
    """Run one depth-first pass and return the first script that costs at most `bound`, or None.

    `lower_bounds[place][state]` is the transposition table. When a node fails, its value is raised to the minimum
    budget with which it might succeed, so no other path or later pass visits it with less.
    """
    goals = ACCEPTING_STATES if goal is None else (goal,)
    path = [("", 0, entry, bound, _moves(rows, 0, entry, goal))]
    while path:
        _, place, state, budget, remaining_moves = path[-1]
        if place == len(rows) and state in goals:
            return "".join(edit for edit, *_ in path)
        for edit, cost, next_place, next_state in remaining_moves:
            if cost + lower_bounds[next_place][next_state] <= budget:
                path.append(
                    (
                        edit,
                        next_place,
                        next_state,
                        budget - cost,
                        _moves(rows, next_place, next_state, goal),
                    )
                )
                break
        else:
            move_bounds = (
                cost + lower_bounds[next_place][next_state]
                for _, cost, next_place, next_state in _moves(rows, place, state, goal)
            )
            lower_bounds[place][state] = min(move_bounds, default=inf)
            path.pop()
    return None


def _moves(
    rows: str, place: int, state: int, goal: int | None
) -> Iterator[tuple[str, int, int, int]]:
    """Yield `(edit, cost, next_place, next_state)` for each valid edit at row index `place`, in ASCII order."""
    row = rows[place : place + 1]
    expected_state = get_next_state(state, "I")
    if row:
        yield "D", DELETE, place + 1, state
    if row or goal is None:
        yield "I", INSERT, place, expected_state
    if row and row != MUST_DELETE:
        penalty = TRUNCATED * row.isupper()
        keep_state = get_next_state(state, "K", row)
        if keep_state is not None:
            yield "K", penalty, place + 1, keep_state
        yield "R", REROLE + penalty, place + 1, expected_state


def _compute_lower_bounds(rows: str, goal: int | None) -> list[list[float]]:
    """Compute the admissible heuristic: a lower bound on the remaining cost for each row index and state.

    It counts mandatory deletions and truncation penalties, plus one edit for each row with an unusable role and one
    for each pair in a disjoint set of adjacent same-role pairs.
    """
    if goal in (NOTHING, SYSTEM):
        # Before the first user turn, every row except one system turn must be deleted.
        remaining_counts = range(len(rows), -1, -1)
        return [
            [
                inf if state > goal else DELETE * max(n - (state < goal), 0)
                for state in STATES
            ]
            for n in remaining_counts
        ]
    min_edit_cost = min(INSERT, REROLE, DELETE - TRUNCATED)
    bounds, cost, unpaired_role, has_system = [[0] * len(STATES)], 0, None, False
    for row in reversed(rows):
        role = row.lower()
        if row == MUST_DELETE:
            cost += DELETE
        else:
            needs_edit = role not in "ua" or role == unpaired_role
            cost += TRUNCATED * row.isupper() + min_edit_cost * needs_edit
            unpaired_role, has_system = (
                None if needs_edit else role
            ), has_system or role == "s"
        bounds.append(
            [
                cost - min_edit_cost * (has_system and state == NOTHING)
                for state in STATES
            ]
        )
    return bounds[::-1]
