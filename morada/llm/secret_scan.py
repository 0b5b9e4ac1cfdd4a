"""Detect credentials in text using three regex patterns, plus a character-level CNN for secrets they miss."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from morada.functions.sql import to_named_columns
from morada.llm.batches import map_slices, get_texts
from morada.llm.char_cnn import AFTER, BEFORE, CharNetwork, sigmoid, encode_windows
from morada.sources.tables import stage

# Patterns in order of precedence. The secret is the last capture group, or the whole match if there are no groups.
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.I | re.A,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
MIN_LENGTHS = {"assign": 12, "access": 18, "hex": 16}
KINDS = (*PATTERNS, "learned")

_LONG_TOKEN_PATTERN = re.compile(r"(?<![\w+/.-])[\w+/.-]{11,}[\w+/-]={0,2}", re.A)
_ASSIGNED_VALUE_PATTERN = re.compile(r"""[:=] *+["']?(?!//)([^\s"',;:=@<>()]{8,})""")
_PLAIN_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

LOGIT_STEPS, MAX_LOGIT = 20, 50


class Finding(NamedTuple):
    """A detected secret's kind and span in code points, end exclusive. Only learned findings have a probability.

    `lead` is the length of the matched prefix before `start`: an assignment's name, separator and quotes.
    """

    kind: str
    start: int
    end: int
    probability: float | None = None
    lead: int = 0


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling coefficients and its decision threshold on the raw logit.

    `recall` and `precision` are measured at that threshold on the holdout set.
    """

    network: CharNetwork
    slope: float
    intercept: float
    threshold: float
    recall: float
    precision: float


def pattern_findings(text: str) -> list[Finding]:
    """Return the leftmost non-overlapping matches of each pattern, excluding those below its minimum length."""
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
    )
    spans = (
        (kind, match.start(), *match.span(match.re.groups)) for kind, match in matches
    )
    findings = (
        Finding(kind, start, end, lead=start - match_start)
        for kind, match_start, start, end in spans
    )
    return [
        finding
        for finding in findings
        if finding.end - finding.start >= MIN_LENGTHS[finding.kind]
    ]


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Return the spans of candidate secrets: long tokens that are not plain words, and assigned values."""
    token_spans = {
        match.span()
        for match in _LONG_TOKEN_PATTERN.finditer(text)
        if not _PLAIN_WORD_PATTERN.fullmatch(match[0])
    }
    return sorted(
        token_spans
        | {match.span(1) for match in _ASSIGNED_VALUE_PATTERN.finditer(text)}
    )


def extract_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    """Return (before, candidate, after), with the context limited to what the network takes as input."""
    return (
        text[max(start - BEFORE, 0) : start],
        text[start:end],
        text[end : end + AFTER],
    )


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_windows: int = 20_000,
    steps: int = 800,
    seed: int = 0,
) -> SecretModel | None:
    """Train a model on reviewed findings with the columns `before`, `candidate`, `after` and `is_secret`.

    A quarter of the distinct candidates is held out. The network is trained on at most `max_windows`
    windows sampled from the rest. The full holdout set is then used to calibrate it (Platt, 1999) and set
    the threshold: a probability of 0.5, or lower if needed to reach `min_recall`.

    Null context is treated as empty, and rows with a null candidate or label are ignored. Returns None
    unless both splits contain positive and negative examples.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("the recall must be above 0 and at most 1")
    labelled_df = stage(
        findings.where("candidate IS NOT NULL AND is_secret IS NOT NULL").selectExpr(
            "coalesce(before, '') AS before",
            "candidate",
            "coalesce(after, '') AS after",
            "boolean(is_secret) AS is_secret",
        )
    )
    is_holdout = f"pmod(xxhash64({seed}, candidate), 4) = 0"

    def encode_batch(batch: pa.RecordBatch) -> dict:
        windows, row_indices = encode_windows(_get_context_triples(batch))
        return {
            "window": list(map(bytes, windows)),
            "is_secret": batch["is_secret"].take(row_indices),
        }

    train_df = map_slices(
        labelled_df.where(f"NOT {is_holdout}"),
        encode_batch,
        "window binary, is_secret boolean",
    )
    sample = (
        train_df.orderBy(xxhash64(lit(seed), "window", "is_secret"))
        .limit(max_windows)
        .toArrow()
    )
    labels = sample["is_secret"].to_numpy()
    if labels.all() or not labels.any():
        return None
    windows = np.frombuffer(b"".join(sample["window"].to_pylist()), np.uint8).reshape(
        len(labels), -1
    )
    network = CharNetwork.fit(windows, labels, steps, seed)

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "logit": network.score(_get_context_triples(batch)).clip(
                -MAX_LOGIT, MAX_LOGIT
            ),
            "is_secret": batch["is_secret"],
        }

    scored_df = map_slices(
        labelled_df.where(is_holdout), score_batch, "logit double, is_secret boolean"
    )
    logit_bins = scored_df.groupBy(
        *to_named_columns(logit=f"floor(logit * {LOGIT_STEPS}) / {LOGIT_STEPS}")
    )
    histogram_df = logit_bins.agg(
        *to_named_columns(
            secrets="count_if(is_secret)", harmless="count_if(NOT is_secret)"
        )
    )
    logits, positives, negatives = (
        np.array(sorted(histogram_df.collect(), reverse=True)).reshape(-1, 3).T
    )
    return (
        _calibrate_model(network, logits, positives, negatives, min_recall)
        if positives.any() and negatives.any()
        else None
    )


def scan_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Return each row's `doc_id` and `findings`, with the findings ordered by start and then by kind.

    The model scores every candidate and adds those that reach its threshold, unless other findings already
    cover them. Without a model only the patterns apply. Null text is treated as empty and has no findings.
    Duplicate rows and rows with a null id are preserved. Empty input returns no rows, and other columns
    are ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        texts = get_texts(batch)
        findings_by_row = list(map(pattern_findings, texts))
        coverage_masks = {}
        for row, finding in _predict_findings(texts, model) if model else ():
            if row not in coverage_masks:
                coverage_masks[row] = _build_coverage_mask(
                    texts[row], findings_by_row[row]
                )
            if not coverage_masks[row][finding.start : finding.end].all():
                coverage_masks[row][finding.start : finding.end] = True
                findings_by_row[row].append(finding)
        sorted_findings = [
            sorted(
                findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
            )
            for findings in findings_by_row
        ]
        return {
            "doc_id": batch["doc_id"],
            "findings": [list(map(tuple, findings)) for findings in sorted_findings],
        }

    finding_schema = "struct<kind: string, start: bigint, end: bigint, probability: double, lead: bigint>"
    return map_slices(
        docs.select("doc_id", "text"),
        scan_batch,
        f"doc_id bigint, findings array<{finding_schema}>",
    )


def _predict_findings(
    texts: list[str], model: SecretModel
) -> Iterator[tuple[int, Finding]]:
    """Yield (row index, finding) for each candidate that reaches the threshold, longest first for equal starts."""
    candidates = [
        (row, *span) for row, text in enumerate(texts) for span in find_candidates(text)
    ]
    candidates.sort(key=lambda candidate: (*candidate[:2], -candidate[2]))
    logits = model.network.score(
        [extract_context(texts[row], start, end) for row, start, end in candidates]
    )
    probabilities = sigmoid(model.slope * logits + model.intercept).tolist()
    for index in np.flatnonzero(logits.clip(-MAX_LOGIT) >= model.threshold):
        row, start, end = candidates[index]
        yield row, Finding("learned", start, end, probabilities[index])


def _build_coverage_mask(text: str, findings: list[Finding]) -> np.ndarray:
    mask = np.zeros(len(text), bool)
    for finding in findings:
        mask[finding.start : finding.end] = True
    return mask


def _get_context_triples(batch: pa.RecordBatch) -> list[tuple[str, str, str]]:
    return list(
        zip(
            *(batch[name].to_pylist() for name in ("before", "candidate", "after")),
            strict=True,
        )
    )


def _calibrate_model(
    network: CharNetwork,
    logits: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    min_recall: float,
) -> SecretModel:
    """Fit the Platt scaling coefficients and the threshold to a histogram sorted by descending logit.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable. Each step
    minimises a quadratic upper bound on the loss, so it cannot overshoot.
    """
    counts = positives + negatives
    smoothed_targets = positives * (positives.sum() + 1) / (
        positives.sum() + 2
    ) + negatives / (negatives.sum() + 2)
    features = np.stack([logits + 0.5 / LOGIT_STEPS, np.ones(len(logits))])
    coefs = np.zeros(2)
    inv_hessian_bound = np.linalg.pinv(features * counts / 4 @ features.T)
    for _ in range(5000):
        coefs += inv_hessian_bound @ (
            features @ (smoothed_targets - counts * sigmoid(coefs @ features))
        )

    recall_threshold = logits[
        np.argmax(np.cumsum(positives) >= min_recall * positives.sum())
    ]
    threshold = (
        min(recall_threshold, -coefs[1] / coefs[0])
        if coefs[0] > 0
        else recall_threshold
    )
    true_positives = positives[logits >= threshold].sum()
    predicted_positives = counts[logits >= threshold].sum()
    return SecretModel(
        network,
        *map(
            float,
            (
                *coefs,
                threshold,
                true_positives / positives.sum(),
                true_positives / predicted_positives,
            ),
        ),
    )
