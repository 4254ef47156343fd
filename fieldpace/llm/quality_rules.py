"""Quality rules with adaptive thresholds per language and source.

Typical values vary by cohort: German has long words, and manuals contain many symbols. Each ratio in `text_ratios`
therefore gets a quantile sketch per language and source, and a document is rejected if it is an outlier relative to
its cohort's quartiles. Unlike a percentile cutoff, this removes nothing from a clean cohort.

The outlier margin also comes from the sketches. It is a multiple of the spread: the interquartile range (IQR) plus
the ratio's sampling noise in the cohort's short texts, taken as the Poisson standard deviation at their typical count
plus one. The noise term prevents a single symbol from rejecting a text in a cohort where most have none.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    when,
)

from fieldpace.llm import quantile_sketches
from fieldpace.llm.text import DOCUMENT_KEY, document_key, to_keyed_rows, text_or_empty
from fieldpace.llm.text_statistics import RATIOS, text_ratios, text_statistics
from fieldpace.operators.groups import broadcast_if_small, skew_safe_join
from fieldpace.storage import stage

# The size quantile used to represent a cohort's short texts.
_SHORT_TEXT_QUANTILE = 0.02


@dataclass(frozen=True)
class Rule:
    """An upper-bound check on a text ratio, with a lower bound as well if `two_sided`.

    `occurrence` is how much one occurrence adds to the ratio's numerator. For example, a trigram that appears twice
    counts as six repeated words.
    """

    ratio: str
    two_sided: bool = False
    occurrence: int = 1


@dataclass(frozen=True)
class QualityRules:
    """Settings for the quality filter.

    A text always fails if it has fewer than `min_words` words or over `max_repeat_percent` percent are in repeats.
    The remaining texts determine the thresholds, which lie `reach` times the spread beyond the quartiles. For
    smoothing, each cohort's sketch, regardless of size, is merged with its language's sketch weighted as
    `prior_texts` texts. Each language's sketch is likewise merged with the corpus sketch.
    """

    rules: tuple[Rule, ...] = (
        Rule("word_length", two_sided=True),
        Rule("symbols"),
        Rule("duplicate_lines"),
        Rule("repeated_words", occurrence=6),
        Rule("capitals"),
    )
    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    prior_texts: int = 50


def evaluate_quality_rules(
    documents: DataFrame, settings: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` columns, `base_failed`, `kept` and `broken_rules` for each row.

    Only `doc_id`, `text`, `lang` and `source` are read. Null text is treated as empty and fails, and texts are not
    truncated. A null language or source forms its own cohort, and null ids are passed through. Duplicate rows are
    all counted and get the same result. Values equal to a threshold pass. Empty input returns an empty DataFrame.
    """
    return _verdicts(documents, settings).drop(*DOCUMENT_KEY, "cohort")


def filter_documents(
    documents: DataFrame, settings: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, with all columns unchanged."""
    join_keys = [*DOCUMENT_KEY, "cohort"]
    rejected = stage(
        _verdicts(documents, settings).filter(~col("kept")).select(*join_keys)
    )
    keyed_rows = to_keyed_rows(documents).withColumn(
        "cohort", struct("row.lang", "row.source")
    )
    return keyed_rows.join(broadcast_if_small(rejected), join_keys, "left_anti").select(
        "row.*"
    )


def compute_cohort_thresholds(sketches: DataFrame, settings: QualityRules) -> DataFrame:
    """Compute each cohort's `limits`: a `low` and `high` threshold for every ratio.

    `sketches` is keyed by `cohort` and `measure`, where the measures are the ratios and their denominators.
    """
    sketches = sketches.withColumn("language", struct("cohort.lang"))
    prior = None
    for keys in (
        ["measure"],
        ["measure", "language"],
        ["measure", "language", "cohort"],
    ):
        pooled = sketches.select(*keys, "bucket", "count")
        if prior is not None:
            pooled = pooled.unionByName(
                skew_safe_join(
                    pooled.select(*keys).distinct(), stage(prior), keys[:-1], keys
                )
            )
        pooled = quantile_sketches.merge(pooled, keys)
        prior = quantile_sketches.downsample_sketches(
            pooled, keys, settings.prior_texts
        )
    probabilities = {"short": _SHORT_TEXT_QUANTILE, "lower": 0.25, "upper": 0.75}
    quantiles = quantile_sketches.estimate_quantiles(
        pooled, ["cohort", "measure"], **probabilities
    ).groupBy("cohort")
    quantiles = quantiles.agg(
        map_from_entries(collect_list(struct("measure", struct(*probabilities)))).alias(
            "of"
        )
    )

    def build_limits(rule: Rule) -> Column:
        quartiles = col("of")[rule.ratio]
        step = rule.occurrence / col("of")[RATIOS[rule.ratio][1]]["short"]
        margin = settings.reach * (
            quartiles["upper"]
            - quartiles["lower"]
            + step * sqrt(quartiles["upper"] / step + 1)
        )
        low = quartiles["lower"] - margin if rule.two_sided else lit(0.0)
        return struct(
            low.alias("low"), (quartiles["upper"] + margin).alias("high")
        ).alias(rule.ratio)

    return quantiles.select(
        "cohort", struct(*map(build_limits, settings.rules)).alias("limits")
    )


def _verdicts(documents: DataFrame, settings: QualityRules) -> DataFrame:
    cohort = struct("lang", "source").alias("cohort")
    stats = stage(
        documents.select(
            "doc_id",
            *document_key(),
            cohort,
            text_statistics(text_or_empty()).alias("n")
        )
    )
    stats = stats.select("doc_id", "n.*", *DOCUMENT_KEY, "cohort")
    is_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    stats = stats.withColumn(
        "base_failed", (col("n_words") < settings.min_words) | is_repetitive
    )

    ratios = {rule.ratio: text_ratios()[rule.ratio] for rule in settings.rules}
    measures = ratios | {
        RATIOS[name][1]: greatest(RATIOS[name][1], lit(1.0)) for name in ratios
    }
    values = stats.filter(~col("base_failed")).withColumns(measures)
    values = values.unpivot("cohort", list(measures), "measure", "value")
    sketches = stage(
        quantile_sketches.build_sketches(values, ["cohort", "measure"], "value")
    )
    thresholds = stage(compute_cohort_thresholds(sketches, settings))

    limits = col("limits")
    out_of_bounds = {
        name: ~value.between(limits[name]["low"], limits[name]["high"])
        for name, value in ratios.items()
    }
    broken_rules = array_compact(
        array(*(when(condition, name) for name, condition in out_of_bounds.items()))
    )
    is_kept = ~col("base_failed") & (size(broken_rules) == 0)
    joined = skew_safe_join(stats, thresholds, ["cohort"], DOCUMENT_KEY, "left")
    return joined.select(
        *stats.columns, is_kept.alias("kept"), broken_rules.alias("broken_rules")
    )
