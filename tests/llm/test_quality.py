"""Tests for quality filtering: text metrics, the binomial upper bound, and cutoff calibration on labelled documents."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from morada.llm import jobs, jobs_sql, quality
from morada.llm.corpus import read_documents, read_labels
from morada.llm.quality import binomial_upper_bound, evaluate_quality
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    labels,
    random_text,
    collect_dicts,
    run_sql,
    stored,
)
from tests.support import assert_same_rows, make_df, collect_tuples

QUALITY_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def test_metrics_for_edge_case_rows_without_labels(spark):
    distinct_words = " ".join(f"{n:06}" for n in range(200_000))
    half_repeated = " ".join(f"{n:02}" for n in range(25)) + " a" * 25
    rows = [
        (None, "a b c d a b c"),
        (1, None),
        (2, ""),
        *[(3, "x #1\n \n \nx #1\nx #1 \nx #1")] * 2,
        (4, "é\x0b🦜\xa0<b>"),
        (5, f"{distinct_words} 000007 000008 000009"),
        (6, half_repeated),
        (7, half_repeated + " a"),
    ]
    assert collect_tuples(
        evaluate_quality(documents(spark, rows), labels(spark, [])).documents,
        *QUALITY_COLUMNS,
    ) == [
        (None, 7, 7, 0, 0, 6, True, False),
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 0, 0, 0, 0, 0, True, False),
        *[(3, 8, 12, 4, 2, 8, True, False)] * 2,
        (4, 2, 6, 2, 0, 0, True, False),
        (5, 200_003, 1_200_018, 0, 0, 6, False, True),
        (6, 50, 75, 0, 0, 25, False, True),
        (7, 51, 76, 0, 0, 26, True, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            documents(spark, []), labels(spark, [(1, 1, 0)])
        ).documents.count()
        == 0
    )


def test_binomial_cdf_at_upper_bound_equals_significance_level(spark):
    cases_df = make_df(
        spark,
        "k bigint, n bigint",
        [(0, 59), (3, 200), (40, 41), (5000, 200_000), (7, 7)],
    )
    for k, n, rate in collect_tuples(
        cases_df.selectExpr("*", binomial_upper_bound("k", "n", 0.01) + " AS rate")
    ):
        log_coeffs = (
            math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            for i in range(k + 1)
        )
        terms = (
            math.exp(log_coeff + i * math.log(rate) + (n - i) * math.log1p(-rate))
            for i, log_coeff in enumerate(log_coeffs)
        )
        assert rate == 1 if k == n else sum(terms) == pytest.approx(0.01, rel=1e-3)


def test_cutoffs_apply_only_to_strata_validated_on_holdout(spark):
    # Synthetic prose, deliberately corrupted with symbols. Such symbols are normal in the "code" stratum.
    def make_noisy_text(seed):
        return random_text(seed, 60).replace(" ", "## ")

    group_specs = [
        (None, 1, 300),
        (None, 0, 200),
        ("code", 1, 200),
        ("rare", 1, 30),
        ("rare", 0, 10),
    ]
    samples = list(
        enumerate(
            (lang, is_good)
            for lang, is_good, count in group_specs
            for _ in range(count)
        )
    )
    is_clean = [
        is_good and not (lang == "code" and n % 8 == 0)
        for n, (lang, is_good) in samples
    ]
    docs_df = documents(
        spark,
        [
            (n, random_text(n, 60) if is_clean[n] else make_noisy_text(n), lang)
            for n, (lang, _) in samples
        ],
    )
    edge_case_labels = [(0, 0, 0), (1, None, 0), (None, 0, 0)]
    result = evaluate_quality(
        docs_df,
        labels(
            spark, [(n, is_good, 0) for n, (_, is_good) in samples] + edge_case_labels
        ),
    )

    rows_by_id = collect_by_doc_id(result.documents)
    assert [n for n in range(len(samples)) if not rows_by_id[n]["kept"]] == list(
        range(300, 500)
    )
    assert "symbol_share" in rows_by_id[300]["failed_rules"]
    cutoffs = {row["stratum"]: row for row in collect_dicts(result.cutoffs)}
    assert (
        set(cutoffs) == {None, "code"}
        and cutoffs["code"]["symbol_share"] > cutoffs[None]["symbol_share"]
    )
    assert cutoffs[None]["false_rejection_bound"] == pytest.approx(
        1 - (0.05 / 3) ** (1 / cutoffs[None]["good"])
    )


def test_job_matches_sql_counts_and_keeps_good_documents(spark, corpus_dir):
    table = jobs.quality_verdicts(spark, corpus_dir).toArrow()
    assert_same_rows(
        table.select(QUALITY_COLUMNS[:-1]),
        run_sql(corpus_dir, jobs_sql.BASE_QUALITY_COUNTS),
    )
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in table.to_pylist()
        if not row["base_failed"]
    }
    label_rows = [
        row for row in stored(corpus_dir, "labels") if row["doc_id"] in kept_by_id
    ]
    good_kept, bad_kept = (
        [kept_by_id[row["doc_id"]] for row in label_rows if row["quality"] == label]
        for label in (1, 0)
    )
    assert sum(good_kept) >= 0.98 * len(good_kept) and sum(bad_kept) <= 0.7 * len(
        bad_kept
    )


def test_calibrated_filter_matches_exhaustive_search(spark, data_dir):
    """The reference tries every cutoff and multiplier, validating each with the binomial CDF rather than its inverse."""
    max_rate = 0.15
    docs_df = read_documents(spark, data_dir)
    pdf = docs_df.selectExpr(
        "*", "pmod(xxhash64(doc_id), 3) = 0 AS proposes"
    ).toPandas()
    pdf = pdf.merge(run_sql(data_dir, jobs_sql.BASE_QUALITY_COUNTS).to_pandas()).query(
        "not base_failed"
    )
    pdf = pdf.merge(pd.DataFrame(stored(data_dir, "labels")), how="left")
    ratios = pd.DataFrame(
        {
            "symbol_share": pdf.n_symbols / pdf.word_chars,
            "capital_share": [sum(map(str.isupper, text)) for text in pdf.text]
            / pdf.word_chars,
            "non_letter_share": (
                pdf.word_chars - [sum(map(str.isalpha, t)) for t in pdf.text]
            )
            / pdf.word_chars,
            "dup_line_share": pdf.n_dup_lines
            / [sum(bool(s.strip()) for s in t.split("\n")) for t in pdf.text],
            "repeat_word_share": pdf.n_repeat_words / pdf.n_words,
        }
    )
    gains = pdf.quality.map({0: 1, 1: -quality.FALSE_REJECTION_COST})
    base_cutoffs = pd.Series(np.nan, ratios.columns)
    for rule, bins in np.ceil(ratios[pdf.proposes & gains.notna()] * 1000).items():
        adjacent_bins = pairwise(sorted(set(bins)))
        candidates = [
            (gains[bins.index][bins >= high].sum(), max(low + high - 1, 1) / 2000)
            for low, high in adjacent_bins
        ]
        base_cutoffs[rule] = max([(0.5, np.nan), *candidates])[1]

    holdout = pdf[~pdf.proposes & gains.notna()]
    keep_mask = pd.Series(True, pdf.index)
    for language, stratum in holdout.groupby("lang"):
        good_index = stratum.index[stratum.quality == 1]
        validated = []
        for multiplier in quality.CUTOFF_MULTIPLIERS:
            rejected = (ratios > multiplier * base_cutoffs).any(axis=1)
            error_counts, n = range(rejected[good_index].sum() + 1), len(good_index)
            if (
                sum(
                    math.comb(n, k) * max_rate**k * (1 - max_rate) ** (n - k)
                    for k in error_counts
                )
                <= 0.05 / 4
            ):
                validated.append(
                    (
                        gains[stratum.index][rejected].sum(),
                        -abs(math.log(multiplier)),
                        multiplier,
                    )
                )
        if validated:
            keep_mask &= (pdf.lang != language) | ~(
                ratios > max(validated)[2] * base_cutoffs
            ).any(axis=1)

    result_df = evaluate_quality(
        docs_df, read_labels(spark, data_dir), max_false_rejection=max_rate
    ).documents
    assert holdout.lang.nunique() == 4 and pdf.lang[~keep_mask].nunique() > 1
    assert [
        doc_id for (doc_id,) in collect_tuples(result_df.where("kept"), "doc_id")
    ] == sorted(pdf.doc_id[keep_mask])
