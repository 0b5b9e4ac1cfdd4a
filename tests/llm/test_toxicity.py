"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from morada.llm import deobfuscation, jobs, toxicity
from morada.llm.corpus import read_documents, read_labels
from morada.llm.toxicity import fit_toxicity, sample_labels, score_toxicity
from tests.llm.support import collect_by_doc_id, documents, labels, random_text, stored
from tests.support import make_df, collect_tuples

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP1D": "stupid",
    "m o r o n": "moron",
    "l.o.s.e.r": "loser",
    "paaaathetiiic": "pathetic",
    "w 0 r t h l 3 s s": "worthless",
    "di$-gu$$$ting": "disgusting",
    "ｔｒ@​sh": "trash",
}


@pytest.fixture(scope="module")
def model(spark, data_root):
    """Fit a model on enough labels that each insult appears as the only insult in some text."""
    input_dir = str(data_root / "sf0.1")
    return fit_toxicity(read_documents(spark, input_dir), read_labels(spark, input_dir))


def test_obfuscated_words_are_restored_and_scored_as_toxic(model):
    texts = [f"with the {obfuscated} that was" for obfuscated in OBFUSCATED_WORDS]
    assert model.restorer.restore(texts) == [
        f"with the {plain} that was" for plain in OBFUSCATED_WORDS.values()
    ]
    assert (
        model.score(
            [f"{text} {other}" for text, other in zip(texts, texts[::-1], strict=True)]
        )
        > 0.5
    ).all()


def test_plain_text_is_unchanged(model):
    texts = [
        "",
        "1000 to 3.14, 1 0 1",
        "that was the loser!",
        "the thing, in the ééan",
        "梦 🦜 привет",
        "?",
    ]
    assert model.restorer.restore(texts) == texts
    assert model.restorer.restore(["", "\0?"]) == ["", " ?"]


def test_viterbi_finds_minimum_cost_path(model):
    restorer, rng = model.restorer, random.Random(0)

    def compute_model_cost(codes):
        symbols = restorer.alphabet.symbols_of(np.array(codes)).astype(int)
        return restorer.costs[
            symbols[:-3] << 15 | symbols[1:-2] << 10 | symbols[2:-1] << 5 | symbols[3:]
        ].sum()

    texts = [
        "".join(rng.choices("tteh1!30 .", k=rng.randint(1, 9))) for _ in range(150)
    ]
    for text, restored in zip(texts, restorer.restore(texts), strict=True):
        candidates = [
            [([code], 0)]
            + [
                ([ord(letter)], deobfuscation.LOOK_ALIKE_COST)
                for letter in deobfuscation.LOOK_ALIKES.get(chr(code), "")
            ]
            * int(in_word)
            + [([], skip_cost)] * int(skip_cost < np.inf)
            for code, in_word, skip_cost in zip(
                *restorer._lattice(restorer.alphabet.read([text])), strict=True
            )
        ]
        costs = {}
        for path in product(*candidates):
            codes = [code for emitted, _ in path for code in emitted]
            decoded = "".join(map(chr, codes)).strip("\0")
            costs[decoded] = min(
                costs.get(decoded, np.inf),
                sum(cost for _, cost in path) + compute_model_cost(codes),
            )
        assert costs[restored] == pytest.approx(min(costs.values()), abs=1e-3)


def test_long_span_decoding_matches_batched_decoding(model, monkeypatch):
    rng = random.Random(1)
    texts = ["".join(rng.choices("tteh1!30 .", k=60)) for _ in range(200)]
    texts.append(" ".join(rng.choices("tteh1!30ras", k=400)))
    results = []
    for threshold in (0, 10**6):
        monkeypatch.setattr(deobfuscation, "LONG_STRETCH", threshold)
        results.append(model.restorer.restore(texts))
    assert results[0] == results[1] != texts


def test_informative_ngrams_are_selected_and_scores_match_reference_model(spark):
    def extract_ngrams(text: str) -> set:
        words = [f"{word} " for word in re.findall(r"[^\W\d_]+", text)]
        prefixes = {
            ("stem", word[:size])
            for word in words
            for size in range(3, min(len(word), 12) + 1)
        }
        return prefixes | {
            ("run", word[start : start + 5])
            for word in words
            for start in range(len(word) - 4)
        }

    toxic_words = random_text(-1, 2500).split()
    texts = [
        f"{random_text(n + 2, 30)} {' '.join(toxic_words[n % 5 :: 5]) * (n % 4 == 0)}"
        for n in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    is_toxic = np.arange(200) % 4 == 0
    fitted_model = fit_toxicity(
        docs, labels(spark, [(n, 1, int(n % 4 == 0)) for n in range(200)])
    )

    doc_ngrams = list(map(extract_ngrams, fitted_model.restorer.restore(texts)))
    evidence = {}
    doc_freq = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for ngram, toxic_count in Counter(
        ngram for ngrams in doc_ngrams[::4] for ngram in ngrams
    ).items():
        clean_count = doc_freq[ngram] - toxic_count
        log_likelihood_ratio = sum(
            n * math.log(max(n, 1) / (toxic_count + clean_count) / prior)
            for n, prior in ((toxic_count, 0.25), (clean_count, 0.75))
        )
        if (
            toxic_count / 50 >= 4 * clean_count / 150
            and log_likelihood_ratio >= toxicity.MIN_EVIDENCE
        ):
            evidence[ngram] = log_likelihood_ratio
    examples = zip(fitted_model.restorer.restore(texts), is_toxic.tolist(), strict=True)
    restored = make_df(spark, "text string, toxic boolean", examples)
    ngram_table, _ = toxicity._select_informative_ngrams(
        restored, fitted_model.restorer.alphabet
    )
    assert 5000 < 0.99 * len(evidence) < len(ngram_table.slots) <= len(evidence)
    features = np.array(
        [[ngram in ngrams for ngram in evidence] for ngrams in doc_ngrams]
    )
    penalties = (
        toxicity.L2_PENALTY
        * (toxicity.MIN_EVIDENCE / np.array(list(evidence.values()))) ** 2
    )
    weights, bias = toxicity._fit_logistic(*np.nonzero(features), is_toxic, penalties)
    assert fitted_model.score(texts) == pytest.approx(
        1 / (1 + np.exp(-bias - features @ weights)), abs=1e-3
    )


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = "that was the thing and " * 60_000
    rows = [
        (None, "the"),
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, long_text + "you stup1d clown")] * 2,
    ]
    scores = [
        score
        for _, score in collect_tuples(score_toxicity(documents(spark, rows), model))
    ]
    assert (
        len(set(scores[:4])) == 1
        and 0 < scores[0] < 0.1
        and 0.5 < scores[4] == scores[5] <= 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "a"), (2, "b"), (2, "b")]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    docs = documents(spark, rows)
    scored = collect_tuples(
        score_toxicity(
            docs,
            fit_toxicity(docs, labels(spark, [(1, 1, 0), (2, 1, None), (None, 1, 1)])),
        )
    )
    assert len(scored) == len(rows) and all(0 < score < 0.5 for _, score in scored)


def test_label_sample_is_bounded_deterministic_and_limited_to_existing_documents(spark):
    docs = documents(spark, [(n, "a") for n in range(200)] * 2)
    labels_df = labels(spark, [(n, 1, n % 2) for n in range(2000)])
    all_labels = collect_tuples(sample_labels(docs, labels_df, 200))
    sample = collect_tuples(sample_labels(docs, labels_df, 50))
    assert all_labels == [(n, n % 2 == 1) for n in range(200)]
    assert len(sample) == 50 and set(sample) < set(all_labels)
    assert collect_tuples(sample_labels(docs, labels_df.repartition(3), 50)) == sample


def test_job_is_accurate_on_held_out_labels_without_leakage(
    spark, corpus_dir, monkeypatch
):
    scored = collect_by_doc_id(jobs.toxicity_scores(spark, corpus_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    held_out_labels = [
        row
        for row in stored(corpus_dir, "labels")
        if scored[row["doc_id"]]["held_out"] and row["toxic"] is not None
    ]
    assert (
        np.mean(
            [
                scored[row["doc_id"]]["predicted"] == row["toxic"]
                for row in held_out_labels
            ]
        )
        >= 0.96
    )

    flipped_labels = read_labels(spark, corpus_dir).selectExpr(
        "doc_id", f"if({jobs.HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    monkeypatch.setattr(jobs, "read_labels", lambda *_: flipped_labels)
    assert collect_by_doc_id(jobs.toxicity_scores(spark, corpus_dir)) == scored
