"""Tests on small input tables with hand-computed expected results."""

import hashlib
from pathlib import Path

import pytest

from morada.models.evaluation import compute_correlations
from morada.plans import crawl, listings, maps, model_logs, preparation
from tests.support import INF, NAN, at, make_df, collect_tuples, write_inputs

COMPLETE_LISTING = {"preco": 10.0, "area": 5.0, "longitude": 1.0, "latitude": 1.0}


def test_crawl_write_keeps_all_pages_and_latest_error_and_scan_is_read_only(
    spark, tmp_path, out
):
    page = {"fetch_id": 1, "content": "abc"}
    failures = [
        {"fetch_id": 2, "erro": "", "fetched_at": at(1)},
        {"fetch_id": 3, "erro": "earlier"},
    ]
    input_dir = write_inputs(
        tmp_path / "full",
        detail_pages=[page, page, *failures, {"fetch_id": 4, "url_imovel": "/b"}],
    )
    assert collect_tuples(crawl.write_crawl_results(spark, input_dir, out)) == [
        (1, "/a", "result", hashlib.sha256(b"abc").hexdigest(), None),
        (2, "/a", "error", None, ""),
        (4, "/b", "result", None, None),
    ]
    files_before = sorted(Path(out).rglob("*"))
    scanned = crawl.scan_crawl_results(
        spark, write_inputs(tmp_path / "none", detail_pages=[]), out
    )
    assert (
        collect_tuples(scanned) == [("/a", 1, ""), ("/b", 1, None)]
        and sorted(Path(out).rglob("*")) == files_before
    )


def test_deduplication_completeness_filter_and_train_test_split(spark, tmp_path):
    complete_row = {"endereco": "Rua A", "preco": 1.0, "area": 1.0}
    rows = [
        complete_row | {"url": "/a", "scraped_at": at(2)},
        complete_row | {"url": "/a", "scraped_at": at(2), "preco": NAN},
        complete_row | {"url": "/a", "area": None},
        complete_row | {"url": "/e"},
        complete_row,
    ]
    input_dir = write_inputs(tmp_path, located_listings=rows)
    deduped = listings.deduplicate_listings(spark, input_dir)
    assert collect_tuples(deduped, "listing_id", "versions", "first_scraped_at") == [
        (2, 3, at(0)),
        (4, 1, at(0)),
    ]
    assert collect_tuples(listings.drop_incomplete(spark, input_dir), "listing_id") == [
        (1,),
        (4,),
    ]
    fold = int(hashlib.md5(b"42:/a").hexdigest()[:8], 16) // 5 % 5
    expected = [*((n, "train", fold) for n in (1, 2, 3)), (4, "test", None)]
    assert (
        collect_tuples(
            preparation.train_test_split(spark, input_dir),
            "listing_id",
            "split",
            "fold",
        )
        == expected
    )


def test_cleaning_funnel_drops_one_row_per_stage(spark, tmp_path):
    valid_content = {"endereco": "Rua A", "preco": "10", "floorSize": "5"}
    overrides = [{}] * 5 + [{"endereco": "Rua B"}, {"preco": "0"}, {"preco": "1.000"}]
    records = [
        {"url": f"/{max(n, 1)}", "content": valid_content | override}
        for n, override in enumerate(overrides)
    ]
    gazetteer = [{"endereco": "Rua A", "longitude": 1.0, "latitude": 1.0}]
    funnel = listings.cleaning_funnel(
        spark, write_inputs(tmp_path, detail_records=records, gazetteer=gazetteer)
    )
    assert collect_tuples(funnel) == [("aluguel", 8, 7, 6, 5, 4, 0.5)]


def test_best_trial_is_earliest_with_lowest_finite_mae(spark, tmp_path):
    maes_by_run = {1: [NAN, 3.0, 2.0, 2.0, -INF, None], 2: [NAN, INF, None]}
    trials = [
        {"run_id": run, "trial_no": n, "mae": mae}
        for run in maes_by_run
        for n, mae in enumerate(maes_by_run[run])
    ]
    best = model_logs.best_trial(
        spark, write_inputs(tmp_path, tuning_trials=trials[::-1] * 2)
    )
    assert collect_tuples(
        best.where("trial_no IS NOT NULL"), "run_id", "trial_no", "mae"
    ) == [(1, 2, 2.0)]


def test_models_are_ranked_on_listings_scored_by_every_model(spark, tmp_path):
    predictions = [
        (1, "a", 10.0, 12.0),
        (2, "a", 20.0, 16.0),
        (3, "a", 30.0, 30.0),
        (1, "b", 10.0, 10.0),
        (2, "b", 20.0, 21.0),
    ]
    log_rows = [
        dict(zip(("listing_id", "model", "y_true", "y_pred"), row, strict=True))
        for row in predictions * 2
    ]
    scoreboard = model_logs.model_scoreboard(
        spark, write_inputs(tmp_path, logged_predictions=log_rows)
    )
    assert collect_tuples(scoreboard, "place", "model", "listings", "r2", "mape") == [
        (1, "b", 2, pytest.approx(0.98), pytest.approx(2.5)),
        (2, "a", 2, pytest.approx(0.6), pytest.approx(20.0)),
    ]


@pytest.mark.parametrize("unit", [1e200, 1e-200])
def test_correlation_preserves_sign_at_extreme_magnitudes(spark, unit):
    df = make_df(
        spark,
        "transacao string, preco double, iptu double",
        [("a", n, (9 - n) * unit) for n in (1.0, 2.0, 5.0)],
    )
    assert collect_tuples(
        compute_correlations(df, ["preco", "iptu"]), "n", "correlation"
    ) == [(3, pytest.approx(-1))]


def test_located_filter_requires_both_coordinates_and_scan_filters_by_market(
    spark, tmp_path
):
    rows = [
        COMPLETE_LISTING | {"url": "/a"},
        {"url": "/b", "longitude": 2.0},
        COMPLETE_LISTING | {"transacao": "venda"},
    ]
    input_dir = write_inputs(
        tmp_path, located_listings=[*rows, rows[2] | {"latitude": NAN}]
    )
    assert collect_tuples(maps.scan_located_listings(spark, input_dir)) == [
        (1, "/a", 1.0, 1.0),
        (2, "/b", 2.0, None),
    ]
    assert collect_tuples(
        maps.filter_located(spark, input_dir), "listing_id", "label"
    ) == [(1, "/a"), (3, None)]


def test_regions_are_numbered_in_code_point_order(spark, tmp_path):
    rows = [
        {"layer": "bairros", "attributes": {"regiao_adm": name}}
        for name in ("a", "Z", None, "Á", "a")
    ]
    input_dir = write_inputs(
        tmp_path,
        geo_features=[*rows, {"layer": "favelas", "attributes": {"regiao_adm": "A"}}],
    )
    classes = maps.region_classes(spark, input_dir)
    assert collect_tuples(classes, "feature_id", "color_class") == [
        (1, 1),
        (2, 0),
        (3, None),
        (4, 2),
        (5, 1),
    ]


def test_tile_counts_at_map_center_and_western_edge(spark, tmp_path):
    coordinates = [
        (0.001, -0.001),
        (0.003, -0.003),
        (-180.0, 0.001),
        (180.0, 0.0),
        (0.0, 86.0),
    ]
    input_dir = write_inputs(
        tmp_path,
        located_listings=[{"longitude": x, "latitude": y} for x, y in coordinates],
    )
    assert collect_tuples(
        maps.map_tile_counts(spark, input_dir),
        "zoom",
        "tile_x",
        "tile_y",
        "listings",
        "longitude",
    ) == [
        tile
        for zoom, center in {12: 2048, 13: 4096, 14: 8192, 15: 16384, 16: 32768}.items()
        for tile in [
            (zoom, 0, center - 1, 1, -180.0),
            (zoom, center, center, 2, pytest.approx(0.002)),
        ]
    ]


def test_training_set_keeps_price_equal_to_upper_iqr_fence(spark, tmp_path):
    # The quartiles are 20 and 40, so the upper IQR fence is 70.
    prices = {
        "aluguel": [10.0, 20.0, 30.0, 40.0, 70.0],
        "venda": [10.0, 20.0, 30.0, 40.0, 71.0, NAN],
    }
    rows = [
        COMPLETE_LISTING | {"url": f"/{m}/{p}", "transacao": m, "preco": p}
        for m in prices
        for p in prices[m]
    ]
    input_dir = write_inputs(
        tmp_path, located_listings=[*rows, rows[0], COMPLETE_LISTING]
    )
    training_ids = collect_tuples(
        preparation.prepare_training_set(spark, input_dir), "listing_id"
    )
    assert training_ids == [(n,) for n in (2, 3, 4, 5, 6, 7, 8, 9, 12)]


def test_one_hot_encoding_ignores_categories_unseen_in_training(spark, tmp_path):
    rows = [
        COMPLETE_LISTING | {"url": "/a", "tipo": "casa"},
        COMPLETE_LISTING | {"url": "/e", "tipo": "apartamento"},
    ]
    assert collect_tuples(
        preparation.one_hot_encode(spark, write_inputs(tmp_path, located_listings=rows))
    ) == [
        (1, "finalidade", 0, "residencial", 1),
        (1, "tipo", 0, "casa", 1),
        (2, "finalidade", 0, "residencial", 1),
        (2, "tipo", 0, "casa", 0),
    ]


def test_error_by_segment_groups_four_or_more_bedrooms(spark, tmp_path):
    predictions = [
        (1, 100.0, 110.0),
        (2, 100.0, 70.0),
        (3, 100.0, INF),
        (9, 100.0, 100.0),
    ]
    log_rows = [
        dict(zip(("listing_id", "y_true", "y_pred"), row, strict=True))
        for row in [*predictions, predictions[0]]
    ]
    input_dir = write_inputs(
        tmp_path,
        logged_predictions=log_rows,
        located_listings=[{"quartos": 4}, {"quartos": 7}, {}],
    )
    assert collect_tuples(model_logs.error_by_segment(spark, input_dir)) == [
        (
            "aluguel",
            "a",
            "nao_identificado",
            "4+",
            2,
            -10.0,
            20.0,
            pytest.approx(20),
            pytest.approx(20),
        )
    ]


def test_only_unlogged_trials_are_pending(spark, tmp_path):
    logged_trials = {1: [0, *range(2, 242), 999], 2: range(243)}
    trials = [
        {"run_id": run, "trial_no": n, "mae": NAN}
        for run in logged_trials
        for n in logged_trials[run]
    ]
    assert collect_tuples(
        model_logs.pending_trials(spark, write_inputs(tmp_path, tuning_trials=trials))
    ) == [
        (1, 1, 0.001, 1, 32, "relu", 0.3),
        (1, 242, 0.1, 3, 128, "sigmoid", 0.5),
    ]


def test_hyperparameter_effects_count_diverged_trials_and_average_only_finite_scores(
    spark, tmp_path
):
    scores = [(0.001, 2.0, 0.25), (0.001, 1.0, 0.75), (0.1, NAN, -INF)]
    trials = [
        {"run_id": 1, "trial_no": n, "lr": lr, "mae": mae, "r2": r2}
        for n, (lr, mae, r2) in enumerate(scores)
    ]
    effects = model_logs.hyperparameter_effects(
        spark, write_inputs(tmp_path, tuning_trials=trials * 2)
    )
    assert collect_tuples(effects.where("axis = 'lr'").drop("transacao", "axis")) == [
        ("0.001", 2, 0, 0.5, 0.25, 1),
        ("0.1", 1, 1, None, None, 0),
    ]
