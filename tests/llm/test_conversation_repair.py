"""Tests for conversation repair against a uniform-cost search over edit scripts. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import groupby, pairwise, product

import pytest

from fieldpace.llm import edit_search
from fieldpace.llm.conversation_repair import (
    UNSPLIT_CHUNK,
    digest_repairs,
    repair_conversations,
)
from fieldpace.llm.edit_search import find_min_cost_script
from fieldpace.llm.queries import repair_digests
from tests.support.tables import collect_tuples

WELL_FORMED = re.compile("(s?(ua)+)?")
VALID_PREFIX = re.compile("s?(ua)*u?")


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr(
        "*",
        "'x' AS piece",
        "'x' AS place",
        "'x' AS rows",
        "'x' AS count",
        "'x' AS `a.b`",
    )


def find_min_cost_repair(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired turns for (role, text, defect) rows, expanding each state only once."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, position, repaired = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not VALID_PREFIX.fullmatch(role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and WELL_FORMED.fullmatch(role_codes):
            return cost, script, repaired
        edits = [("I", 2, 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, defect in rows[position : position + 1]:
            edits.append(("D", 3, 1, []))
            if defect in (None, "truncated"):
                edits.append(("K", bool(defect), 1, [(role, text)]))
                edits += [
                    ("R", 2 + bool(defect), 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, consumed, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + edit,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def expected_digests(rows: list[tuple]) -> list[tuple]:
    rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    digests = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        conv_rows = list(conv_rows)
        messages, turn_numbers = [row[2:] for row in conv_rows], {
            row[1] for row in conv_rows
        } - {None}
        defects = []
        for position, (role, text) in enumerate(messages):
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            if not non_whitespace:
                defects.append("blank")
            elif (role, text) in messages[:position]:
                defects.append("duplicate")
            else:
                defects.append(None if non_whitespace[-1] in ".!?" else "truncated")
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, script, repaired = find_min_cost_repair(
            [(*message, defect) for message, defect in zip(messages, defects)]
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
        digests.append(
            (conv_id, gaps, *defect_counts, illegal_transitions, cost, script, digest)
        )
    return digests


def make_random_turns(
    rng: random.Random, conv_id: int | None, count: int
) -> list[tuple]:
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "agent", "User", "", None]
    )
    endings = ["."] * 4 + ["?\n", "!\t ", "", "…", ".\xa0"]
    texts = [
        f"é{rng.randrange(2 * count)}{rng.choice(endings)}" for _ in range(count)
    ] + [" \r\n", "", None]
    turn_numbers = [None, *range(-2, count + 3)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(count)
    ]


def test_finds_min_cost_script_for_all_short_conversations():
    for codes in (
        codes for length in range(5) for codes in product("suaoSUAO-", repeat=length)
    ):
        rows = [
            (
                code.lower(),
                "",
                "blank" if code == "-" else "truncated" * code.isupper() or None,
            )
            for code in codes
        ]
        assert (
            find_min_cost_script("".join(codes)) == find_min_cost_repair(rows)[:2]
        ), codes


def test_failed_states_are_not_searched_again(monkeypatch):
    """Each `uuoa` has several repairs and the heuristic is too low by one, so the search is exponential without memoization."""
    calls, original_moves = [], edit_search._moves
    monkeypatch.setattr(
        edit_search, "_moves", lambda *node: calls.append(node) or original_moves(*node)
    )
    assert find_min_cost_script("uuauoa" * 40)[0] == 5 * 40
    assert len(calls) < 100_000


def test_repairs_example_conversation(spark):
    """Deleting the truncated answer costs the same as keeping it after an inserted question; the tie-break sorts D before I."""
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello"),
        (1, 2, "assistant", "Hello"),
        (1, 3, "user", " "),
        (1, 6, "user", "Why?"),
    ]
    expected_turns = [("system", "Be brief."), ("user", "Why?"), ("assistant", "")]
    [(*summary, actual_turns)] = collect_tuples(
        repair_conversations(make_turns_df(spark, rows))
    )
    assert summary == [1, 0, 3, 1, 1, 1, 3, 11, "KDDDKI"]
    assert [tuple(turn.values()) for turn in actual_turns] == expected_turns


@pytest.mark.parametrize("piece_rows", [256, 3])
def test_edge_case_rows_match_brute_force_regardless_of_chunk_size(
    spark, many_partitions, piece_rows
):
    rng = random.Random(0)
    rows = [
        row
        for conv_id in (None, *range(300))
        for row in make_random_turns(rng, conv_id, rng.randint(1, 14))
    ]
    rows += [*rows[::9], (None,) * 4, (-1, 0, "user", "long " * 400_000 + "text.")]
    rows += [(-2, turn, "tool", f"cut {turn}") for turn in range(10)]
    rows += [(-2, 10, "system", "Late."), (-2, 11, "user", "So?")]
    assert collect_tuples(
        digest_repairs(repair_conversations(make_turns_df(spark, rows), piece_rows))
    ) == expected_digests(rows)


def test_skewed_conversation_and_duplicate_rows_are_split_across_chunks(
    spark, many_partitions, nothing_is_small
):
    rows = (
        make_random_turns(random.Random(1), 7, 1_500)
        + [(7, 5, "user", "Again.")] * 1_000
    )
    chunks_df = (
        repair_conversations(make_turns_df(spark, rows), 100)
        .selectExpr("*", "spark_partition_id() AS task")
        .checkpoint()
    )
    assert (
        max(
            len(script.replace("I", ""))
            for (script,) in collect_tuples(chunks_df, "audit")
        )
        <= 100
    )
    assert len(set(collect_tuples(chunks_df, "task"))) > 3
    assert collect_tuples(digest_repairs(chunks_df)) == expected_digests(rows)


def test_handles_empty_conversations_and_empty_input(spark):
    rows = [(None, 0, "user", "Hi."), (2, 0, "user", "Gone.")]
    df = make_turns_df(spark, rows)
    empty_digest_row = (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert collect_tuples(repair_digests(df.filter("conv_id IS NULL"), df)) == [
        *expected_digests(rows[:1]),
        empty_digest_row,
    ]
    assert collect_tuples(repair_digests(df.limit(0), df.limit(0))) == []


def test_only_unsplit_conversations_are_hashed_as_a_single_chunk(spark):
    """The first chunk of the first long conversation could be mistaken for an unsplit conversation."""
    rng = random.Random(2)
    rows = [
        *make_random_turns(rng, 1, 9),
        *make_random_turns(rng, 2, 4),
        (3, 0, "user", " "),
    ]
    chunks_df = repair_conversations(make_turns_df(spark, rows), 4)
    assert collect_tuples(
        chunks_df.filter(chunks_df["piece"] == UNSPLIT_CHUNK), "conv_id"
    ) == [(2,), (3,)]
    assert collect_tuples(digest_repairs(chunks_df)) == expected_digests(rows)


def test_unsplit_conversation_texts_are_shuffled_once(spark, capsys):
    repair_conversations(
        make_turns_df(spark, make_random_turns(random.Random(3), 1, 5))
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
