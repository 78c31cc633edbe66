"""Quality filters with thresholds calibrated to bound the false rejection rate. Uses no Python UDFs.

Each rule has a baseline threshold, and a document's *severity* is its maximum signal-to-threshold ratio. A document
is rejected if its severity exceeds its stratum's *leniency*, a threshold multiplier. For each leniency on a fixed
grid, the null hypothesis "the stratum's false rejection rate is too high" is tested on labelled documents with an
exact binomial test (Learn then Test; Angelopoulos et al., 2021). Fixed-sequence testing within each stratum, starting
from the highest leniency, and a Bonferroni correction across strata make all guarantees hold simultaneously.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from creditroll.llm.corpus import broadcast_if_small, doc_id
from creditroll.llm.expressions import let, matches
from creditroll.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Baseline threshold for each rule, keyed by the signal's (numerator, denominator) columns.
CUTOFFS = {
    ("n_symbols", "n_words"): 0.1,
    ("n_dup_lines", "n_lines"): 0.3,
    ("n_repeat_words", "n_words"): 0.2,
    ("n_capitals", "word_chars"): 0.2,
    ("word_chars", "n_words"): 10.0,
}
# Threshold multipliers from 0.25 to 32, spaced geometrically by a factor of 2 ** (1 / 4).
LENIENCY_GRID = tuple(2 ** (step / 4) for step in range(-8, 21))


@dataclass(frozen=True)
class RiskControl:
    """Baseline thresholds and the risk bound that calibration must satisfy.

    With probability ``1 - error_level``, the false rejection rate is at most ``max_false_rejection`` in every
    stratum. This assumes that the labelled documents are an independent sample of their strata.
    """

    max_false_rejection: float = 0.05
    error_level: float = 0.05
    cutoffs: Mapping[tuple[str, str], float] = field(default_factory=CUTOFFS.copy)

    def severity(self) -> Column:
        """Return a row's maximum signal-to-threshold ratio across all rules."""
        ratios = (
            try_divide(num, denom) / cutoff
            for (num, denom), cutoff in self.cutoffs.items()
        )
        return greatest(lit(0.0), *ratios)


def quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum`` and the counts used by the quality rules, computed on each row's full text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a trigram that occurs more than once. ``base_failed`` flags texts that are too short or too repetitive.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def word_counts(words: Column) -> Column:
        return array(
            size(words), length(array_join(words, "")), _count_repeated_words(words)
        )

    def line_counts(lines: Column) -> Column:
        return array(size(lines), size(lines) - size(array_distinct(lines)))

    counts = docs.select(
        doc_id(),
        col(stratum).cast("string").alias("stratum"),
        let(matches(text, WORD_PATTERN), word_counts).alias("words"),
        let(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            line_counts,
        ).alias("lines"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("capitals"),
    )
    exprs = {
        "n_words": col("words")[0],
        "word_chars": col("words")[1],
        "n_symbols": col("symbols"),
        "n_dup_lines": col("lines")[1],
        "n_repeat_words": col("words")[2],
        "n_lines": col("lines")[0],
        "n_capitals": col("capitals"),
    }
    signals = counts.select(
        "doc_id",
        "stratum",
        *[expr.cast("long").alias(name) for name, expr in exprs.items()]
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    signals: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Select the best leniency for each stratum in which one satisfies the risk bound.

    Returns ``stratum, leniency, n_good, good_rejected, bad_rejected, p_value``.

    ``labels`` has ``doc_id`` and ``quality`` (1 means good). A document with any good label is good, and duplicate
    rows count once. Null labels are excluded, as are documents that fail the base rules, since thresholds do not
    affect them. Among the leniencies that pass the test, the one that maximises ``bad_rejected - good_rejected`` is
    selected, with ties broken by the highest leniency.
    """
    labels_by_doc = labels.filter(col("quality").isNotNull()).groupBy(doc_id())
    doc_labels = labels_by_doc.agg(
        bool_or(col("quality").cast("int") == 1).alias("good")
    )
    eligible = signals.filter(~col("base_failed")).select(
        "doc_id", "stratum", control.severity().alias("severity")
    )
    n_exceeded = size(
        F.filter(lit(list(LENIENCY_GRID)), lambda leniency: col("severity") > leniency)
    )
    holdout = (
        eligible.distinct()
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "good", n_exceeded.alias("exceeded"))
    )
    histogram = materialize(holdout.count(), "holdout")
    n_strata = histogram.select("stratum").distinct().count()

    def count_docs(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_rejected = col("exceeded") > col("step")
    is_good = col("good")
    candidates = histogram.select(
        "*", posexplode(lit(list(LENIENCY_GRID))).alias("step", "leniency")
    )
    metrics = candidates.groupBy("stratum", "leniency").agg(
        count_docs(is_good).alias("n_good"),
        count_docs(is_good & is_rejected).alias("good_rejected"),
        count_docs(~is_good & is_rejected).alias("bad_rejected"),
    )
    # The p-value never decreases as leniency falls, so filtering on it is equivalent to fixed-sequence testing.
    within_limit = col("good_rejected") < col("n_good") * control.max_false_rejection
    p_value = when(
        within_limit,
        binomial_cdf(col("good_rejected"), col("n_good"), control.max_false_rejection),
    )
    valid = metrics.withColumn("p_value", p_value).filter(
        col("p_value") * n_strata <= control.error_level
    )
    net_loss = col("good_rejected") - col("bad_rejected")
    rank_window = Window.partitionBy("stratum").orderBy(net_loss, desc("leniency"))
    return (
        valid.withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Return each row's ``quality_signals`` with its ``severity``, its stratum's ``leniency`` and a ``kept`` flag.

    A stratum with too few good labels to calibrate has a null leniency, and only the base rules apply to it.
    Null is treated as a separate stratum. A null or empty text has no words and fails the base rules. A severity
    equal to the leniency passes. Duplicate rows and rows with a null id are evaluated normally, and extra columns
    are ignored.
    """
    signals = materialize(quality_signals(docs, stratum), "signals")
    calibration = calibrate(signals, labels, control).select(
        col("stratum").alias("calibrated"), "leniency"
    )
    leniencies = broadcast_if_small(materialize(calibration, "leniencies"))
    joined = signals.join(
        leniencies, col("stratum").eqNullSafe(col("calibrated")), "left"
    )
    exceeds_threshold = coalesce(col("severity") > col("leniency"), lit(False))
    scored = joined.drop("calibrated").withColumn("severity", control.severity())
    return scored.withColumn("kept", ~(col("base_failed") | exceeds_threshold))


def binomial_cdf(successes: Column, trials: Column, prob: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summing the terms in log space."""

    def add_term(acc: Column, count: Column) -> Column:
        log_pmf = acc[0] + log((trials - count + 1) / count * (prob / (1 - prob)))
        return array(
            log_pmf, greatest(log_pmf, acc[1]) + log1p(exp(-F.abs(log_pmf - acc[1])))
        )

    log_pmf_zero = trials * log1p(lit(-prob))
    counts = array_remove(sequence(lit(0), successes.cast("long")), 0)
    return aggregate(
        counts, array(log_pmf_zero, log_pmf_zero), add_term, lambda acc: exp(acc[1])
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, avoiding a shuffle or quadratic search."""
    n_trigrams = size(words) - 2

    def build_trigram(word: Column, position: Column) -> Column:
        trigram = concat_ws(" ", word, words[position + 1], words[position + 2])
        return struct(trigram.alias("run"), position.alias("place"))

    def count_covered_words(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["run"].isin(
                get(ordered, index - 1)["run"], get(ordered, index + 1)["run"]
            )

        positions = transform(
            F.filter(ordered, is_duplicate),
            lambda x: sequence(x["place"], x["place"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    trigrams = transform(F.slice(words, 1, n_trigrams), build_trigram)
    return when(
        n_trigrams > 1, let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)
