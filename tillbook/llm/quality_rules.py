"""Quality rules with statistically calibrated cutoffs (based on "Learn then Test", Angelopoulos et al. 2021).

The rules are fixed in advance, so every labelled document serves as holdout data. Within each stratum (e.g.
language), a cutoff is accepted only if an exact binomial test shows that its false rejection rate is low enough.
The tests are corrected for multiple comparisons, so the guarantee holds for any choice of accepted cutoffs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillbook.llm.expressions import unique_column_name
from tillbook.llm.quality_signals import with_signals
from tillbook.operators.joins import prepare_lookup
from tillbook.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule computes a ratio from 0 to 1, where higher values indicate lower quality.
RULES = {
    "symbols": lambda counts: try_divide(counts["n_symbols"], counts["word_chars"]),
    "non_letters": lambda counts: try_divide(
        counts["n_non_letters"], counts["word_chars"]
    ),
    "capitals": lambda counts: try_divide(counts["n_capitals"], counts["word_chars"]),
    "long_words": lambda counts: 1
    - try_divide(counts["n_words"], counts["word_chars"]),
    "duplicate_lines": lambda counts: try_divide(
        counts["n_dup_lines"], counts["n_lines"]
    ),
    "repeated_words": lambda counts: try_divide(
        counts["n_repeat_words"], counts["n_words"]
    ),
}
# Ratios are rounded up to thousandths, so a rule has at most 1,001 candidate cutoffs regardless of the label count.
_NUM_BINS = 1000


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate cutoffs on all ``docs`` whose ``doc_id`` has a ``quality`` in ``labels`` (1 is good, 0 is bad).

    With probability ``confidence``, simultaneously across all strata, the combined cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, assuming the labelled ones are an
    independent sample. Within a stratum, the rule with the highest gain gets half of that risk budget, the next a
    quarter, and so on. Each rule uses the cutoff with the fewest errors within its budget, midway between two
    observed values, so the actual false rejection rate is usually much lower.

    Returns ``stratum``, ``rule``, ``cutoff``, ``risk``, ``n_good``, ``good_rejected`` and ``bad_rejected``. Rules
    with no gain and strata with too few good labels for significance are omitted. Null is treated as its own
    stratum. Null labels are ignored, conflicting labels resolve to the lower one, and duplicate rows count once.
    """
    histogram = materialize(_build_histogram(docs, labels, stratum))
    candidates = _find_candidate_cutoffs(histogram)

    gain_window = Window.partitionBy("stratum").orderBy(desc("best_gain"), "rule")
    ranked = candidates.withColumn(
        "best_gain", F.max("gain").over(Window.partitionBy("stratum", "rule"))
    )
    ranked = materialize(
        ranked.withColumn(
            "risk", max_false_rejection / F.pow(2, dense_rank().over(gain_window))
        )
    )

    # Bonferroni correction over strata, rules and possible risk budgets. A rule's nested cutoffs count as one test.
    n_tests = max(histogram.select("stratum").distinct().count(), 1) * len(RULES) ** 2
    failure_limits = compute_tolerated_failures(
        ranked.select("n_good", "risk").distinct(), (1 - confidence) / n_tests
    )
    accepted = ranked.join(failure_limits, ["n_good", "risk"]).filter(
        "good_rejected <= tolerated"
    )

    choice = struct("cutoff", "risk", "n_good", "good_rejected", "bad_rejected")
    best = accepted.groupBy("stratum", "rule").agg(
        max_by(choice, struct("gain", "cutoff")).alias("choice")
    )
    return best.select(
        "stratum", lit(list(RULES))[col("rule")].alias("rule"), "choice.*"
    )


def with_quality(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang", output: str = "quality"
) -> DataFrame:
    """Add an ``output`` struct with the ``with_signals`` counts, ``base_failed``, ``failed_rules`` and ``kept``.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or with more than half
    their words in repeated n-grams. Only the base rules apply in a stratum without cutoffs. A ratio equal to its
    cutoff passes. Texts are not truncated. All rows, including duplicates, and all columns are preserved, except
    that an existing ``output`` column is overwritten.
    """
    join_key = unique_column_name(docs, "_stratum")
    cutoffs_col = unique_column_name(docs, "_cutoffs")
    cutoffs_by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    lookup = prepare_lookup(
        cutoffs.groupBy(col("stratum").alias(join_key)).agg(
            cutoffs_by_rule.alias(cutoffs_col)
        )
    )

    def apply_rules(counts: Column) -> Column:
        exceeds_cutoff = [
            _bin_index(rule, counts) / _NUM_BINS
            > try_element_at(cutoffs_col, lit(rule))
            for rule in RULES
        ]
        failed_rules = array_compact(
            array(
                *[when(exceeds, rule) for exceeds, rule in zip(exceeds_cutoff, RULES)]
            )
        )
        return (
            counts.withField("base_failed", _fails_base_rules(counts))
            .withField("kept", ~_fails_base_rules(counts) & (size(failed_rules) == 0))
            .withField("failed_rules", failed_rules)
        )

    joined = docs.join(lookup, col(stratum).eqNullSafe(col(join_key)), "left")
    return (
        with_signals(joined, output)
        .withColumn(output, apply_rules(col(output)))
        .drop(join_key, cutoffs_col)
    )


def compute_tolerated_failures(tests: DataFrame, alpha: float) -> DataFrame:
    """Compute ``tolerated``, the largest k with P(Binomial(n_good, risk) <= k) <= alpha, per ``n_good`` and ``risk``.

    A test is omitted if even zero failures would not be significant. Binomial terms are computed from the ratio of
    consecutive terms. Those beyond twelve standard deviations are negligible at double precision and are skipped.
    """
    n = col("n_good")
    risk = col("risk")
    k = col("k")
    half_width = 12 * sqrt(n * risk) + 40
    outcomes = sequence(
        greatest(floor(n * risk - half_width), lit(0)),
        least(ceil(n * risk + half_width), n),
    )
    log_ratio = when(k > 0, log((n - k + 1) / k * risk / (1 - risk))).otherwise(0.0)
    test_window = Window.partitionBy("n_good", "risk")
    return (
        tests.withColumn("k", explode(outcomes))
        .withColumn("log_term", F.sum(log_ratio).over(test_window.orderBy("k")))
        .withColumn("term", exp(col("log_term") - F.max("log_term").over(test_window)))
        .withColumn(
            "p_value",
            F.sum("term").over(test_window.orderBy("k"))
            / F.sum("term").over(test_window),
        )
        .filter(col("p_value") <= alpha)
        .groupBy("n_good", "risk")
        .agg(F.max("k").alias("tolerated"))
    )


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _bin_index(rule: str, counts: Column) -> Column:
    return ceil(RULES[rule](counts) * _NUM_BINS)


def _build_histogram(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Count the ``good`` and ``bad`` documents that pass the base rules, per stratum, rule and bin."""
    doc_labels = (
        labels.dropna(subset="quality")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    labelled = docs.select("doc_id", "text", col(stratum).alias("stratum")).join(
        prepare_lookup(doc_labels), "doc_id"
    )
    signals = with_signals(labelled, "counts").drop("text").distinct()
    counts = col("counts")
    is_good = col("is_good")
    bins = array(*[_bin_index(rule, counts) for rule in RULES])
    return (
        signals.filter(~_fails_base_rules(counts))
        .select("stratum", "is_good", posexplode(bins).alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad"))
    )


def _find_candidate_cutoffs(histogram: DataFrame) -> DataFrame:
    """Return the cutoffs between observed bins with a positive ``gain`` (bad minus good documents rejected)."""
    rule_window = Window.partitionBy("stratum", "rule")
    descending_window = rule_window.orderBy(desc("step"))
    cutoff = floor((col("step") + lead("step").over(descending_window)) / 2) / _NUM_BINS
    return (
        histogram.select(
            "stratum",
            "rule",
            cutoff.alias("cutoff"),
            F.sum("good").over(rule_window).alias("n_good"),
            F.sum("good").over(descending_window).alias("good_rejected"),
            F.sum("bad").over(descending_window).alias("bad_rejected"),
        )
        .withColumn("gain", col("bad_rejected") - col("good_rejected"))
        .filter("gain > 0 AND cutoff IS NOT NULL")
    )
