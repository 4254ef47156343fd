"""Rank published values that are in range but probably mistyped or misread."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    array_compact,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    percentile,
    rint,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from fieldpace.functions.measures import null_if_out_of_range
from fieldpace.models.linear import clamp
from fieldpace.operators.ranking import with_global_row_number
from fieldpace.operators.series import (
    MAX_WEEKLY_GAP_DAYS,
    series_window,
    readings,
    with_day_no,
)
from fieldpace.schemas import LOGICAL_KEY
from fieldpace.storage import stage

# Offset statistics are fitted separately for this many progress bins.
_NUM_BINS = 32
# Lower bound on the spread, since values are commonly revised by one percentage point.
_MIN_SPREAD = 0.01
# The 10th and 90th percentiles of a normal distribution lie this many standard deviations apart.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Scale errors caused by a misplaced decimal point or a percentage read as a fraction.
_DECIMAL_SHIFT_FACTORS = (0.01, 0.1, 10, 100)


def _reference_columns() -> dict[str, Column]:
    """Return four reference values, from three different reports, that each approximate a reading."""
    day = col("day_no")
    has_previous = day - lag(day).over(series_window()) <= MAX_WEEKLY_GAP_DAYS
    has_next = lead(day).over(series_window()) - day <= MAX_WEEKLY_GAP_DAYS
    return {
        "reading_before": when(has_previous, lag("progress_pct").over(series_window())),
        "printed_before": null_if_out_of_range("prev_week_pct"),
        "reprinted": when(
            has_next, lead(null_if_out_of_range("prev_week_pct")).over(series_window())
        ),
        "reading_after": when(has_next, lead("progress_pct").over(series_window())),
    }


def _bin_index(reference_value: Column) -> Column:
    """Return a value's progress bin. Bins are narrower near 0 and 1, where the typical offset changes fastest."""
    return floor(acos(1 - 2 * reference_value) / np.pi * _NUM_BINS).cast("int")


def _fit_offset_stats(
    df: DataFrame, reference_names: list[str]
) -> dict[str, list[list[float]]]:
    """Estimate the median and spread of the reading's offset from each reference, per progress bin.

    Percentiles make the fixed-size model robust to the outliers it is meant to detect.
    """
    unpivoted = df.unpivot("progress_pct", reference_names, "witness", "says").filter(
        col("says").isNotNull()
    )
    offset = rint((col("progress_pct") - col("says")) * 1000) / 1000
    histogram = unpivoted.groupBy(
        "witness", _bin_index(col("says")).alias("level"), offset.alias("step")
    ).count()
    percentiles = histogram.groupBy("witness", "level").agg(
        percentile("step", [0.1, 0.5, 0.9], col("count"))
    )
    offset_stats = {
        name: [[0.0, _MIN_SPREAD]] * (_NUM_BINS + 1) for name in reference_names
    }
    for name, bin_idx, (p10, median, p90) in percentiles.collect():
        offset_stats[name][bin_idx] = [
            median,
            max((p90 - p10) / _INTERDECILE_RANGE_SIGMAS, _MIN_SPREAD),
        ]
    return offset_stats


def suspect_values(published: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Return readings that are outliers against most of their references, highest score first by `review_rank`.

    Each reference gives an expected value and a robust z-score. `score` is the lower median of those
    z-scores and `expected_pct` is the corresponding expected value. Majority voting prevents one bad
    value from flagging its valid neighbours. A reading needs at least two references to be scored.
    """
    value = col("progress_pct")
    expected = col("expected_pct")
    references = _reference_columns()
    df = with_day_no(readings(published)).withColumns(references)
    in_other_column = value.isin(col("prev_year_pct"), col("five_year_avg_pct")).alias(
        "in_other_column"
    )
    df = stage(df.select(*LOGICAL_KEY, value, in_other_column, *references))

    score_structs, votes = [], []
    for name, bin_stats in _fit_offset_stats(df, list(references)).items():
        reference_value = col(name)
        median_offset, spread = (
            lit(np.array(column))[_bin_index(reference_value)]
            for column in zip(*bin_stats)
        )
        z_score = F.abs(value - reference_value - median_offset) / spread
        score_struct = struct(
            z_score.alias("score"),
            clamp(reference_value + median_offset, 0.0, 1.0).alias("expected_pct"),
        )
        score_structs.append(when(reference_value.isNotNull(), score_struct))
        votes.append(
            when(reference_value.isNull(), 0)
            .when(z_score >= min_score, 1)
            .otherwise(-1)
        )
    num_references = size("verdicts")
    flagged = df.filter(sum(votes) > 0).withColumn(
        "verdicts", sort_array(array_compact(array(*score_structs)))
    )
    scored = flagged.filter(num_references >= 2).select(
        "*", inline(F.slice("verdicts", shiftright(num_references + 1, 1), 1))
    )

    # Use a relative tolerance, because any value divided by 100 is close to a true 0.
    best_estimate = coalesce("reprinted", expected)
    cause = (
        when(
            least(
                *(
                    F.abs(value * factor - best_estimate)
                    for factor in _DECIMAL_SHIFT_FACTORS
                )
            )
            < best_estimate / 2,
            "decimal_shift",
        )
        .when(col("in_other_column"), "wrong_column")
        .otherwise("unexplained")
    )
    suspects = scored.select(
        *LOGICAL_KEY, value, expected, "score", cause.alias("likely_cause")
    )
    return with_global_row_number(
        stage(suspects), [desc("score"), *LOGICAL_KEY], "review_rank"
    )
