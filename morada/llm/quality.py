"""Quality filters with a guaranteed bound on the false rejection rate, using only DataFrame functions.

A third of the labelled documents are used to fit a cutoff for each rule. The rest form a holdout set on
which every stratum tests a grid of stricter and looser multiples of those cutoffs. A multiple is certified
if the exact binomial upper bound on its false rejection rate is within the allowed rate. The rejection sets
are nested, so this is a fixed-sequence test that needs no multiple-testing correction; a Bonferroni
correction splits the risk across strata. See Angelopoulos et al., "Learn then Test" (2021).
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from morada.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    comma_separated,
    literal,
    literal_array,
    to_named_columns,
    quoted,
)
from morada.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    count_matches,
    null_safe_key,
    select_with_key,
)
from morada.operators.joins import attach
from morada.operators.latest import keep_latest
from morada.sources.tables import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_BASE_FAILED_CONDITION = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)

# Each rule computes a ratio between 0 and 1 and rejects documents whose ratio exceeds the cutoff.
RULES = {
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "non_letter_share": "try_divide(n_non_letters, word_chars)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
}
SHARE_STEPS = 1000
CUTOFF_MULTIPLIERS = tuple(2 ** (step / 4) for step in range(-2, 13))
FALSE_REJECTION_COST = 4
TERMS_PER_ARRAY = 4096


@dataclass(frozen=True)
class QualityResult:
    """Per-document quality results and the cutoffs that produced them.

    `documents` has each row's key, counts, `base_failed`, `failed_rules` and `kept`. `cutoffs` has one row
    per certified stratum: a cutoff per rule, the number of `good` holdout documents, how many of them were
    rejected (`lost`), and the resulting `false_rejection_bound`.
    """

    documents: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> QualityResult:
    """Flag documents that are too short, mostly repetitive, or above a certified cutoff.

    With probability at least 1 - `risk`, the cutoffs reject at most `max_false_rejection` of the good
    documents that pass the base rules, in all strata simultaneously. A stratum with too few labels to
    certify falls back to the base rules. Null is treated as its own stratum.

    Every row is evaluated, including duplicates and rows with a null id. Null text is treated as empty
    and therefore fails. Null labels are ignored, and a document is good if any of its labels is positive.
    Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 0.5):
        raise ValueError(
            "the false rejection rate must lie between 0 and 1, and the risk between 0 and 0.5"
        )
    stats_df = stage(_compute_text_stats(docs, stratum_col))
    doc_labels_df = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_named_columns(is_good="max(quality) = 1"))
    )
    candidates_df = keep_latest(
        stats_df.where("NOT base_failed AND doc_id IS NOT NULL"),
        ["doc_id"],
        [*KEY_COLUMNS, "stratum_key"],
    )
    labelled_df = stage(
        with_columns(
            candidates_df.join(doc_labels_df, "doc_id"),
            proposes="pmod(xxhash64(doc_id), 3) = 0",
        )
    )

    proposed_cutoffs = _propose_cutoffs(labelled_df.where("proposes"))
    cutoffs_df = stage(
        _certify_cutoffs(
            labelled_df.where("NOT proposes"),
            proposed_cutoffs,
            max_false_rejection,
            risk,
        )
    )

    result_df = attach(
        stats_df,
        cutoffs_df.select("stratum_key", *RULES),
        ["stratum_key"],
        KEY_COLUMNS,
        "left",
    )
    failure_exprs = comma_separated(
        f"if({ratio} > {rule}, {literal(rule)}, NULL)" for rule, ratio in RULES.items()
    )
    result_df = with_columns(
        result_df, failed_rules=f"array_compact(array({failure_exprs}))"
    ).drop("stratum_key", *RULES)
    result_df = with_columns(
        result_df, kept="NOT base_failed AND size(failed_rules) = 0"
    )
    return QualityResult(result_df, cutoffs_df.drop("stratum_key"))


def with_base_quality_flag(df: DataFrame, text_expr: str) -> DataFrame:
    """Add a `base_failed` column that is true if `text_expr` is too short or mostly repetitive. Needs no labels."""
    words_df = with_columns(
        df,
        words=f"regexp_extract_all(coalesce({text_expr}, ''), {literal(WORD_PATTERN)}, 0)",
    )
    counts_df = _with_repeat_words(
        with_columns(words_df, n_words="bigint(size(words))")
    )
    return with_columns_no_pushdown(
        counts_df, base_failed=_BASE_FAILED_CONDITION
    ).select(*df.columns, "base_failed")


def binomial_upper_bound(failures: str, trials: str, risk: float) -> str:
    """Build SQL for the Clopper-Pearson upper bound, bisecting for the rate at which the binomial CDF equals `risk`."""
    midpoint = "((bracket.low + bracket.high) / 2)"
    next_bracket = f"""if({_binomial_cdf(failures, trials, midpoint)} > {literal(risk)},
        struct({midpoint} AS low, bracket.high AS high), struct(bracket.low AS low, {midpoint} AS high))"""
    initial_bracket = f"struct(double({failures} / {trials}) AS low, 1D AS high)"
    return f"if({failures} < {trials}, aggregate(sequence(1, 30), {initial_bracket}, (bracket, step) -> {next_bracket}).high, 1D)"


def _binomial_cdf(failures: str, trials: str, rate: str) -> str:
    """Build SQL for the exact binomial CDF. Requires a rate of at least failures / trials.

    To avoid underflow, the accumulator holds the log of the latest term and the sum relative to that term.
    """
    term_ratio = f"(({trials} - i + 1) / i * {rate} / (1 - {rate}))"
    next_state = f"struct(state.log_term + ln({term_ratio}) AS log_term, 1 + state.relative / {term_ratio} AS relative)"
    term_indices = (
        f"sequence(first_term, least(first_term + {TERMS_PER_ARRAY - 1}, {failures}))"
    )
    return f"""aggregate(
        sequence(0L, bigint({failures}), {TERMS_PER_ARRAY}L),
        struct({trials} * log1p(-{rate}) AS log_term, 1D AS relative),
        (so_far, first_term) -> aggregate({term_indices}, so_far, (state, i) -> if(i = 0, state, {next_state})),
        total -> exp(total.log_term) * total.relative)"""


def _compute_text_stats(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Compute text statistics within each row to avoid shuffling individual words."""
    tokenized_df = select_with_key(
        docs,
        "doc_id",
        f"{quoted(stratum_col)} AS stratum",
        f"{null_safe_key(quoted(stratum_col))} AS stratum_key",
        f"regexp_extract_all(coalesce(text, ''), {literal(WORD_PATTERN)}, 0) AS words",
        f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE {literal(WORD_PATTERN)}) AS lines",
        f"{count_matches('text', '[#*$%&|<>]')} AS n_symbols",
        f"{count_matches('text', r'\p{Lu}')} AS n_capitals",
        f"{count_matches('text', r'[^\p{L}\p{M}\s]')} AS n_non_letters",
    )
    counts_df = with_columns(
        tokenized_df,
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
    ).drop("lines")
    return with_columns(
        _with_repeat_words(counts_df).drop("words"), base_failed=_BASE_FAILED_CONDITION
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of words covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into one integer, which is cheap to sort and rules out nearly
    all trigrams. The few that share a hash are then compared as text, so the count is exact.
    """

    def trigram_words(start: str) -> str:
        return comma_separated(f"words[{start} + {offset}]" for offset in range(3))

    def filter_to_duplicates(key_template: str) -> str:
        key, prev_key, next_key = (
            key_template.format(item)
            for item in ("item", "get(found, i - 1)", "get(found, i + 1)")
        )
        return f"filter(found, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"

    starts = "if(n_words >= 3, sequence(0, size(words) - 3), array())"
    start = "int(code & 2147483647)"
    trigram_struct = (
        f"struct(concat_ws(' ', {trigram_words(start)}) AS text, {start} AS start)"
    )
    for step_expr in (
        f"sort_array(transform({starts}, start -> shiftleft(xxhash64({trigram_words('start')}), 32) | start))",
        f"sort_array(transform({filter_to_duplicates('shiftright({}, 32)')}, code -> {trigram_struct}))",
        f"sort_array({filter_to_duplicates('{}.text')}.start)",
        "transform(found, (start, i) -> least(3, start - get(found, i - 1)))",
    ):
        df = with_columns(df, found=step_expr)
    return with_columns(
        df, n_repeat_words="aggregate(found, 0L, (total, added) -> total + added)"
    ).drop("found")


def _propose_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """For each rule with a positive net gain, return the midpoint of the gap that best separates the classes."""
    bin_exprs = comma_separated(
        f"{literal(rule)}, ceil({ratio} * {SHARE_STEPS})"
        for rule, ratio in RULES.items()
    )
    unpivoted_df = labelled_df.selectExpr(
        "is_good", f"stack({len(RULES)}, {bin_exprs}) AS (rule, step)"
    )
    histogram_df = unpivoted_df.groupBy("rule", "step").agg(
        *to_named_columns(gain=f"sum(if(is_good, -{FALSE_REJECTION_COST}, 1))")
    )
    desc_window = "OVER (PARTITION BY rule ORDER BY step DESC)"
    candidates_df = histogram_df.selectExpr(
        "rule",
        f"sum(gain) {desc_window} AS total_gain",
        f"greatest(step - 1 + lead(step) {desc_window}, 1) / {2 * SHARE_STEPS} AS cutoff",
    )
    best_df = (
        candidates_df.where("total_gain > 0")
        .groupBy("rule")
        .agg(*to_named_columns(cutoff="max(struct(total_gain, cutoff)).cutoff"))
    )
    return dict(best_df.collect())


def _certify_cutoffs(
    holdout_df: DataFrame,
    proposed_cutoffs: Mapping[str, float],
    max_false_rejection: float,
    risk: float,
) -> DataFrame:
    """Return each stratum's best certified cutoffs. The bounds hold simultaneously, so selection needs no correction."""
    cutoff_exprs = {
        rule: f"slack * {literal(proposed_cutoffs.get(rule))}" for rule in RULES
    }
    is_rejected = " OR ".join(
        f"{ratio} > {cutoff_exprs[rule]}" for rule, ratio in RULES.items()
    )
    grouped = with_columns(
        holdout_df, slack=f"explode({literal_array(CUTOFF_MULTIPLIERS)})"
    ).groupBy("stratum_key", "stratum", "slack")
    count_cols = to_named_columns(
        good="count_if(is_good)",
        lost=f"count_if(is_good AND ({is_rejected}))",
        caught=f"count_if(NOT is_good AND ({is_rejected}))",
    )
    counts_df = stage(grouped.agg(*count_cols).where("good > 0"))
    num_strata = max(counts_df.count() // len(CUTOFF_MULTIPLIERS), 1)

    max_rate = literal(max_false_rejection)
    bound_expr = f"if(lost < good * {max_rate}, {binomial_upper_bound('lost', 'good', risk / num_strata)}, 1D)"
    certified_df = with_columns(counts_df, false_rejection_bound=bound_expr).where(
        f"false_rejection_bound <= {max_rate}"
    )
    order_by = [f"caught - {FALSE_REJECTION_COST} * lost", "-abs(ln(slack))", "slack"]
    return with_columns(
        keep_latest(certified_df, ["stratum_key"], order_by), **cutoff_exprs
    ).drop("slack")
