"""Rule-based quality filtering with adaptive thresholds per language and source.

Long words are normal in German and symbols are normal in a programming forum, so a global cutoff
either drops good text or keeps low-quality text. Instead, each signal gets a quantile sketch per
language and source, and a document is rejected if it lies far outside the quartiles of its group.
Unlike a percentile cutoff, these Tukey-style fences reject nothing in a group without outliers.

Most clean texts have no symbols or repeats, so fences based on quartiles alone would allow none.
The fences therefore also account for sampling noise. The square root of a count has a standard
error of about 0.5 regardless of its mean (Anscombe, 1948), so on that scale the noise depends only
on text length, which is also sketched. No signal needs its own hand-tuned threshold.

All logic uses DataFrame expressions. The texts are read once and never shuffled for evaluation.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    hypot,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playtally.llm import quantile_sketch
from playtally.llm.expressions import let, sanitize_text
from playtally.llm.selection import exclude_ids
from playtally.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Base rules: fixed thresholds that apply to every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Fences allow for the sampling noise of a text at this quantile of its group's lengths.
SHORT_TEXT_QUANTILE = 0.05

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Signal(NamedTuple):
    """A quality signal, the ratio `count` / `per`. One occurrence adds about `step` to `count`.

    If `tightens` is set, the fences narrow as the text gets longer. This suits small denominators
    such as line counts, where the sampling noise of a short text would allow any ratio.
    """

    name: str
    count: str
    per: str
    step: int = 1
    two_sided: bool = False
    tightens: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)

    def is_outside(self, baselines: Column, fence_multiplier: float) -> Column:
        """Check if sqrt(ratio) is more than `fence_multiplier` spreads beyond the nearer quartile.

        The spread combines the interquartile range with the standard error of a short text in the
        group, or of this text if it is shorter. If `tightens` is set, the short text's length is
        replaced by the geometric mean of this text's length and the group's upper-quartile length.
        A longer text is then allowed more occurrences, but at a lower rate.
        """
        lower, upper = (
            sqrt(baselines[self.name][quartile]) for quartile in ("lower", "upper")
        )
        doc_length = col(self.per)
        length_quantiles = baselines[self.per]
        effective_length = least(
            doc_length,
            (
                sqrt(doc_length * length_quantiles["upper"])
                if self.tightens
                else length_quantiles["short"]
            ),
        )
        margin = fence_multiplier * hypot(
            upper - lower, sqrt(try_divide(lit(self.step), effective_length)) / 2
        )
        sqrt_ratio = sqrt(self.value())
        return (sqrt_ratio > upper + margin) | (
            (sqrt_ratio < lower - margin) & self.two_sided
        )


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", tightens=True),
    Signal("repeated_words", "n_repeat_words", "n_words", step=REPEAT_WINDOW),
    Signal("capitals", "n_capitals", "word_chars"),
)


def evaluate_quality_rules(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence_multiplier: float = 4.0,
    min_group: int = 50,
) -> DataFrame:
    """Evaluate documents (`doc_id`, `text`, `lang`, `source`), returning one row per input row.

    Returns `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept` and `outliers`, the names of the
    signals outside their fences. Null or empty texts have no words and fail the base rules. A null
    language or source forms its own group. Duplicate rows get identical results, a value exactly on
    a fence is not an outlier, and empty input gives an empty result.
    """
    doc_metrics = materialize(measure(docs), "measures")
    sketches = materialize(sketch_signals(doc_metrics, signals), "sketches")
    baselines = materialize(compute_group_baselines(sketches, min_group), "norms")
    return apply_outlier_thresholds(doc_metrics, baselines, signals, fence_multiplier)


def filter_by_rules(docs: DataFrame, **options) -> DataFrame:
    """Drop documents whose id is rejected by `evaluate_quality_rules`, preserving all columns."""
    return exclude_ids(
        docs, evaluate_quality_rules(docs, **options).filter(~col("kept"))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Compute each document's counts, `base_failed` flag, `group` key and text hash."""
    text = col("text")

    def compute_word_counts(words: Column) -> Column:
        return _long_struct(
            n_words=size(words),
            word_chars=length(array_join(words, "")),
            n_repeat_words=_count_repeated_words(words),
        )

    def compute_line_counts(lines: Column) -> Column:
        n_duplicates = size(lines) - size(array_distinct(lines))
        return _long_struct(n_lines=size(lines), n_dup_lines=n_duplicates)

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    group = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    nested_counts = docs.select(
        "doc_id", group.alias("group"), sanitize_text().alias("text")
    ).select(
        "doc_id",
        "group",
        xxhash64(text).alias("text_hash"),
        regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        let(words, compute_word_counts).alias("words"),
        let(lines, compute_line_counts).alias("lines"),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    flat_counts = nested_counts.select("*", "words.*", "lines.*").drop("words", "lines")
    return flat_counts.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(
    doc_metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Sketch each `signal` and its denominator per `group`, over texts that pass the base rules.

    Texts are deduplicated within each group so that duplicates cannot skew the baseline.
    """
    sketch_columns = {signal.name: signal.value() for signal in signals}
    sketch_columns |= {signal.per: col(signal.per).cast("double") for signal in signals}
    values = (
        doc_metrics.filter(~col("base_failed"))
        .select(
            "group",
            "text_hash",
            *(value.alias(name) for name, value in sketch_columns.items()),
        )
        .distinct()
        .unpivot("group", list(sketch_columns), "signal", "value")
    )
    return quantile_sketch.sketch(values, ["group", "signal"], "value")


def compute_group_baselines(sketches: DataFrame, min_group: int) -> DataFrame:
    """Build a `norms` map per `group` from each sketched metric to its quartiles and `short` quantile.

    A group with fewer than `min_group` texts falls back to the merged sketch of its language, or to
    that of the whole corpus if the language is also too small.
    """
    quantiles = {"short": SHORT_TEXT_QUANTILE, "lower": 0.25, "upper": 0.75}
    baseline_map = map_from_entries(collect_list(struct("signal", struct(*quantiles))))
    levels = {"group": min_group, "language": min_group, "corpus": 0}
    keyed_sketches = sketches.withColumns(
        {"language": struct("group.lang"), "corpus": col("group").isNotNull()}
    )
    groups = keyed_sketches.select(*levels).distinct()
    for level, min_count in levels.items():
        keys = [level, "signal"]
        estimates = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(keyed_sketches, keys), keys, quantiles
        )
        eligible_groups = estimates.filter(col("count") >= min_count).groupBy(level)
        groups = groups.join(
            eligible_groups.agg(baseline_map.alias(f"of_{level}")), level, "left"
        )
    return groups.select(
        "group", coalesce(*(f"of_{level}" for level in levels)).alias("norms")
    )


def apply_outlier_thresholds(
    doc_metrics: DataFrame,
    baselines: DataFrame,
    signals: Sequence[Signal],
    fence_multiplier: float,
) -> DataFrame:
    """Join documents to their group's baselines and flag outliers.

    Only the base rules apply to a group without baselines. Spark broadcasts the baselines if they
    are small, and otherwise splits skewed partitions.
    """
    outlier_names = (
        when(signal.is_outside(col("norms"), fence_multiplier), signal.name)
        for signal in signals
    )
    outliers = array_compact(array(*outlier_names))
    passes_rules = ~col("base_failed") & (size("outliers") == 0)
    evaluated_docs = doc_metrics.join(baselines, "group", "left").withColumn(
        "outliers", outliers
    )
    return evaluated_docs.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", passes_rules.alias("kept"), "outliers"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. N-grams are compared by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda ngram_hash, index: struct(
                ngram_hash.alias("hash"), index.alias("start")
            ),
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        starts = let(sort_array(ngrams), find_duplicate_starts)
        return when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    hashes = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_ngram)
    return when(size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)).otherwise(
        0
    )


def _long_struct(**fields: Column) -> Column:
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))
