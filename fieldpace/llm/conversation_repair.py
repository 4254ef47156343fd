"""Detect faults in conversations and repair their structure with minimum-cost edits (see `edit_search`).

No single task loads or searches a long conversation. It is split into chunks, each chunk is searched for every pair
of grammar states, and only those few costs are brought together to select the states at the chunk boundaries.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from math import inf
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from fieldpace.llm.arrays import map_batches, map_rows, iter_rows
from fieldpace.llm.edit_search import (
    ASSISTANT,
    MUST_DELETE,
    NOTHING,
    STATES,
    USER,
    find_min_cost_script,
    get_next_state,
)
from fieldpace.operators.groups import broadcast_if_small
from fieldpace.storage import Scratch, stage

CHUNK_ROWS = 256
UNSPLIT_CHUNK = 0
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_SORT_COLUMNS = ["turn", "role", "text"]
_AUDIT_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", audit string"
_REPAIR_SCHEMA = (
    f"piece long, {_AUDIT_SCHEMA}, turns array<struct<role:string,text:string>>"
)


def repair_conversations(
    turns_df: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repair conversations in chunks of up to `chunk_rows` rows.

    Returns one row per `conv_id` and `piece` (the chunk ID), with its `COUNT_COLUMNS`, `audit` and repaired `turns`.
    To reassemble a conversation, sum the counts and concatenate the audits and turns in `piece` order. The result
    doesn't depend on `chunk_rows`. `piece` is `UNSPLIT_CHUNK` if and only if the conversation wasn't split.

    Only a row's first matching fault is counted: `blank`, `duplicate` (same role and text as an earlier row), or
    `truncated` (doesn't end in `.`, `!` or `?`). `gaps` counts skipped turn numbers, and `illegal` counts adjacent
    pairs whose role initials aren't `su`, `ua` or `au`. `audit` is the minimum-cost edit script that yields either an
    empty conversation or an optional system turn followed by user/assistant pairs. Keep costs 0, Rerole 2, Insert (of
    an empty turn) 2, and Delete 3. Blank and duplicate rows must be deleted, and retaining a truncated row adds 1.
    Ties go to the first script in ASCII order.

    Only `conv_id`, `turn`, `role` and `text` are read. Rows are sorted by turn (nulls first), then role and text.
    A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and a repeated row is a
    duplicate. Texts are read in full regardless of length. Empty input produces empty output.
    """
    if chunk_rows < 1:
        raise ValueError("piece_rows must be positive.")
    string_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns_df.select(
        "conv_id", col("turn").cast("long").alias("turn"), *string_cols
    )
    sizes_df = rows.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = broadcast_if_small(stage(sizes_df.filter(col("count") > chunk_rows)))
    is_long = col("conv_id").eqNullSafe(col("long_id"))

    short_df = rows.join(long_ids_df, is_long, "left_anti").withColumns(
        {"place": lit(UNSPLIT_CHUNK), "repeats": lit(False)}
    )
    unsplit_boundaries = {"entry": lit(NOTHING), "goal": lit(None), "before": lit(None)}
    chunks_df = _collect_chunks(short_df, "conv_id").withColumns(unsplit_boundaries)
    if not long_ids_df.isEmpty():
        chunks_df = chunks_df.unionByName(
            _with_boundary_states(
                _split_into_chunks(
                    rows.join(long_ids_df, is_long, "left_semi"), chunk_rows
                )
            )
        )
    return map_rows(
        chunks_df,
        _repair_chunk,
        f"conv_id {dict(rows.dtypes)['conv_id']}, {_REPAIR_SCHEMA}",
    )


def digest_repairs(chunks_df: DataFrame) -> DataFrame:
    """Return one row per `conv_id` with its `COUNT_COLUMNS`, `audit` and the `repaired_sha256` of its `role:text` lines.

    An unsplit conversation is hashed in the partition that repaired it, to avoid shuffling its texts again. SHA-256 is
    sequential, so the chunks of a split conversation stream through one task, which keeps only the audit in memory.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(
            iter_rows(batches), lambda piece: piece[0]
        ):
            totals = [0] * len(COUNT_COLUMNS)
            audits = []
            hasher = hashlib.sha256()
            separator = b""
            for _, *counts, audit, unsplit_digest, lines in conversation:
                totals = list(map(add, totals, counts))
                audits.append(audit)
                if lines:
                    hasher.update(separator + lines)
                    separator = b"\n"
            yield conv_id, *totals, "".join(audits), (
                unsplit_digest or hasher.digest()
            ).hex()

    lines = concat_ws(
        "\n",
        transform("turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])),
    )
    is_unsplit = col("piece") == UNSPLIT_CHUNK
    unsplit_digest = when(is_unsplit, unhex(sha2(lines, 256)))
    split_lines = when(~is_unsplit, lines.cast("binary"))
    sorted_df = chunks_df.select(
        "conv_id",
        "piece",
        *COUNT_COLUMNS,
        "audit",
        unsplit_digest.alias("hashed"),
        split_lines.alias("lines"),
    )
    sorted_df = (
        sorted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .drop("piece")
    )
    schema = f"conv_id {dict(chunks_df.dtypes)['conv_id']}, {_AUDIT_SCHEMA}, repaired_sha256 string"
    return map_batches(sorted_df, digest_partition, schema)


def _collect_chunks(rows: DataFrame, *keys: str) -> DataFrame:
    """Collect each group into a chunk of sorted `rows`, using its minimum `place` as the chunk ID (`piece`)."""
    grouped = rows.repartition(*keys).groupBy(*keys)
    sorted_rows = sort_array(collect_list(struct(*_SORT_COLUMNS, "repeats")))
    return grouped.agg(F.min("place").alias("piece"), sorted_rows.alias("rows")).select(
        "conv_id", "piece", "rows"
    )


def _split_into_chunks(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Split conversations into chunks with globally unique IDs. A range sort splits even runs of equal turn numbers."""
    with Scratch(rows.sparkSession) as scratch:
        with_ids_df = scratch.stage(
            rows.withColumn("place", monotonically_increasing_id())
        )
        sorted_df = with_ids_df.orderBy("conv_id", *_SORT_COLUMNS, "place")
        indexed_df = scratch.stage(
            sorted_df.withColumn(
                "place", monotonically_increasing_id() + UNSPLIT_CHUNK + 1
            )
        )
        first_seen_df = indexed_df.groupBy("conv_id", "role", sha2("text", 256)).agg(
            F.min("place").alias("place")
        )
        flagged_df = indexed_df.join(
            first_seen_df.select("place", lit(False).alias("repeats")), "place", "left"
        )
        chunked_df = flagged_df.fillna({"repeats": True}).withColumn(
            "stretch", expr(f"place DIV {chunk_rows}")
        )
        return stage(_collect_chunks(chunked_df, "conv_id", "stretch"))


def _with_boundary_states(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's `entry` and `goal` states in the minimum-cost script, and its preceding row (`before`)."""
    window = Window.partitionBy("conv_id").orderBy("piece")
    last_row = struct(
        *(element_at(col("rows")[name], -1).alias(name) for name in ("turn", "role"))
    )
    context_df = chunks_df.select("conv_id", "piece", last_row.alias("last")).select(
        "piece",
        F.first("piece").over(window).alias("first"),
        lag("last").over(window).alias("before"),
        lead("piece").over(window).isNull().alias("is_last"),
    )
    context_df = broadcast_if_small(stage(context_df))
    costs_df = map_rows(
        chunks_df.join(context_df, "piece").select("first", "piece", "rows", "is_last"),
        _compute_transition_costs,
        "first long, piece long, ways array<struct<entry:int,goal:int,cost:int>>",
    )
    transitions_df = costs_df.repartition("first").sortWithinPartitions("piece")
    transitions_df = stage(
        map_batches(
            transitions_df,
            _select_optimal_transitions,
            "piece long, entry int, goal int",
        )
    )
    return chunks_df.join(context_df.select("piece", "before"), "piece").join(
        broadcast_if_small(transitions_df), "piece"
    )


def _compute_transition_costs(
    first: int, piece: int, rows: list[dict], is_last: bool
) -> tuple:
    """Compute a chunk's minimum cost for each feasible pair of states, sorted by edit script.

    No script of a chunk is a prefix of another, so the first chunk in which two audits differ determines their order.
    """
    encoded_rows = _encode_rows(rows, _detect_faults(rows))
    state_pairs = [
        (entry, goal) for entry in STATES for goal in ([None] if is_last else STATES)
    ]
    solutions = {
        pair: best
        for pair in state_pairs
        if (best := find_min_cost_script(encoded_rows, *pair))
    }
    return (
        first,
        piece,
        [
            (*pair, solutions[pair][0])
            for pair in sorted(solutions, key=lambda pair: solutions[pair][1])
        ],
    )


def _select_optimal_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each chunk, yield the first transition that lies on a minimum-cost path through its conversation."""
    for _, conversation in groupby(iter_rows(batches), lambda row: row[0]):
        chunks = [
            (chunk_id, [tuple(transition.values()) for transition in transitions])
            for _, chunk_id, transitions in conversation
        ]
        remaining_cost, best_goals = {None: 0}, []
        for _, transitions in reversed(chunks):
            best = {}
            for entry, goal, cost in transitions:
                if cost + remaining_cost[goal] < best.get(entry, (inf,))[0]:
                    best[entry] = cost + remaining_cost[goal], goal
            remaining_cost = {entry: cost for entry, (cost, _) in best.items()}
            best_goals.append([best[entry][1] for entry in STATES])
        state = NOTHING
        for (chunk_id, _), goals in zip(chunks, reversed(best_goals)):
            yield chunk_id, state, goals[state]
            state = goals[state]


def _repair_chunk(
    conv_id,
    piece: int,
    rows: list[dict],
    entry: int,
    goal: int | None,
    before: dict | None,
) -> tuple:
    faults = _detect_faults(rows)
    encoded_rows = _encode_rows(rows, faults)
    cost, script = find_min_cost_script(encoded_rows, entry, goal)
    adjacent_pairs = list(pairwise([before, *rows] if before else rows))
    gaps = sum(
        max(b["turn"] - a["turn"] - 1, 0)
        for a, b in adjacent_pairs
        if a["turn"] is not None
    )
    illegal = sum(
        a["role"][:1] + b["role"][:1] not in _VALID_ROLE_PAIRS
        for a, b in adjacent_pairs
    )

    repaired = []
    state = entry
    remaining_rows = zip(rows, encoded_rows)
    for edit in script:
        row, encoded_row = ({"text": ""}, "") if edit == "I" else next(remaining_rows)
        state = get_next_state(state, edit, encoded_row)
        if edit != "D":
            repaired.append(
                (row["role"] if edit == "K" else _ROLES[state], row["text"])
            )
    return (
        conv_id,
        piece,
        gaps,
        *map(faults.count, FAULT_TYPES),
        illegal,
        cost,
        script,
        repaired,
    )


def _detect_faults(rows: list[dict]) -> list[str | None]:
    """Return each row's first fault, or None. `repeats` flags duplicates whose original may be in another chunk."""
    faults, seen = [], set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        last_char = row["text"].rstrip(_WHITESPACE)[-1:]
        fault_flags = (
            not last_char,
            row["repeats"] or dedup_key in seen,
            last_char not in ".!?",
        )
        faults.append(
            FAULT_TYPES[fault_flags.index(True)] if any(fault_flags) else None
        )
        seen.add(dedup_key)
    return faults


def _encode_rows(rows: list[dict], faults: list[str | None]) -> str:
    """Encode each row as one character, in the format that `edit_search` expects."""
    initials = (
        row["role"][0] if row["role"].startswith(("s", "u", "a")) else "o"
        for row in rows
    )
    encodings = ({None: initial, "truncated": initial.upper()} for initial in initials)
    return "".join(
        encoding.get(fault, MUST_DELETE) for encoding, fault in zip(encodings, faults)
    )
