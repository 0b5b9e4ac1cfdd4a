"""Tests for secret scanning. All credentials in this file are fake."""

import random
import string

import numpy as np
import pytest

from morada.llm import jobs
from morada.llm.char_cnn import CharNetwork, encode_windows
from morada.llm.secret_scan import fit_secret_model, pattern_findings, scan_secrets
from tests.llm.support import collect_by_doc_id, documents, random_text
from tests.support import make_df, collect_tuples

FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"


def make_fake_key(seed: int, length: int = 30) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reviewed(seed: int) -> tuple:
    """Return a labelled finding: a secret key, a checksum or an identifier. Keys and checksums differ only in context."""
    return [
        (
            random_text(seed, 5) + " ",
            make_fake_key(seed),
            " " + random_text(seed + 1, 3),
            True,
        ),
        (
            random_text(seed, 3) + " checksum ",
            make_fake_key(seed),
            " " + random_text(seed + 1, 3),
            False,
        ),
        (
            random_text(seed, 5) + " ",
            random_text(seed + 2, 4).replace(" ", "_"),
            " " + random_text(seed + 1, 3),
            False,
        ),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, make_fake_key(0), None, True),
        ("", None, "", True),
        ("", "unlabelled", "", None),
    ]
    return fit_secret_model(
        make_df(spark, FINDINGS_SCHEMA, [*map(reviewed, range(1800)), *edge_case_rows])
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🦜 API_Key\" : 'abcdefghijk.'", [("assign", 14, 26)]),
        ("token=short secret=abcdefghijk", []),
        ("token=password:abcdefghijklmn", []),
        ("toKen=abcdefghijklmn token\t=abcdefghijklmn".replace("K", "K"), []),
        ("AKIA0123456789ABC xAKIA0123456789ABCDz", [("access", 19, 37)]),
        (
            "passwd=0123456789abcdef 0123456789abcde",
            [("assign", 7, 23), ("hex", 7, 23)],
        ),
    ],
)
def test_pattern_findings_report_kind_and_span(text, expected):
    assert [finding[:3] for finding in pattern_findings(text)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(
        tuple(w.astype(float) for w in CharNetwork.untrained(rng).weights)
    )
    windows = encode_windows(reviewed(seed)[:3] for seed in range(4))[0]
    labels = np.array([1, 0, 0, 1])

    def compute_loss():
        return np.logaddexp(0, network.logits(windows) * (1 - 2 * labels)).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        initial_loss = compute_loss()
        weights += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def test_threshold_maintains_recall_on_unseen_findings(model):
    test_rows = [reviewed(seed) for seed in range(5000, 6500)]
    logits = model.network.score([row[:3] for row in test_rows])
    is_secret = np.array([row[3] for row in test_rows])
    assert model.recall >= 0.98
    assert (logits >= model.threshold)[is_secret].mean() > 0.96 and (
        logits >= model.threshold
    )[~is_secret].mean() < 0.02


def test_noisy_labels_yield_calibrated_probabilities_and_lower_threshold(spark):
    noisy_rows = [
        (*reviewed(seed)[:3], seed % 3 == 0 or seed % 12 == 1) for seed in range(6000)
    ]
    noisy_model = fit_secret_model(
        make_df(spark, FINDINGS_SCHEMA, noisy_rows), steps=300
    )
    docs_df = documents(
        spark, [(seed, "".join(reviewed(seed)[:3])) for seed in range(9001, 9300, 3)]
    )
    probs = [
        finding["probability"]
        for row in collect_by_doc_id(scan_secrets(docs_df, noisy_model)).values()
        for finding in row["findings"]
    ]
    assert (
        noisy_model.recall >= 0.98
        and len(probs) > 70
        and np.mean(probs) == pytest.approx(0.25, abs=0.08)
    )


def test_scan_combines_model_and_pattern_findings_across_full_text(spark, model):
    prefix = random_text(1, 100_000) + " "
    rows = [
        (
            1,
            f"{prefix}{make_fake_key(1)} checksum {make_fake_key(2)} and token={make_fake_key(3)}",
        ),
        (2, f"see {'long_plain_name_' * 40}{make_fake_key(4, 48)} here"),
        *[(3, random_text(2, 300))] * 2,
        (4, None),
        (None, ""),
    ]
    actual = collect_tuples(
        scan_secrets(documents(spark, rows), model).selectExpr(
            "doc_id", "findings.kind", "findings.start"
        )
    )
    expected = [
        (1, ["learned", "assign"], [len(prefix), len(prefix) + 81]),
        (2, ["learned"], [4]),
    ]
    assert actual == [(None, [], []), *expected, (3, [], []), (3, [], []), (4, [], [])]


def test_handles_empty_inputs_and_missing_model(spark):
    assert fit_secret_model(make_df(spark, FINDINGS_SCHEMA, [])) is None
    assert scan_secrets(documents(spark, []), None).count() == 0
    assert (
        len(
            collect_by_doc_id(scan_secrets(documents(spark, [(1, "f" * 16)]), None))[1][
                "findings"
            ]
        )
        == 1
    )


def test_job_requires_enough_training_data_and_detects_key_missed_by_patterns(
    spark, tmp_path
):
    before, key, after, _ = reviewed(9000)
    rows = [(1, before + key + after), (2, random_text(1, 40)), (3, None)]
    findings_path = f"{tmp_path}/reviewed_findings.parquet"
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, FINDINGS_SCHEMA, [reviewed(0)]).write.parquet(findings_path)
    with pytest.raises(ValueError, match="too few"):
        jobs.secret_findings(spark, str(tmp_path))
    make_df(spark, FINDINGS_SCHEMA, map(reviewed, range(1, 1800))).write.parquet(
        findings_path, "append"
    )
    result_df = jobs.secret_findings(spark, str(tmp_path)).drop("probability")
    assert collect_tuples(result_df) == [(1, "learned", len(before), len(before + key))]
