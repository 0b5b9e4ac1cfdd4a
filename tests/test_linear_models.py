"""Tests for linear models and the jobs that use them, checked against NumPy least squares on the full table."""

import numpy as np
import pandas as pd
import pytest

from morada.models.features import LOCATION, STRUCTURE, InputColumns, Preprocessor
from morada.models.linear import Linear
from morada.models.moments import gather_moments
from morada.models.pipeline import load_pipeline
from morada.plans import preparation, studies
from morada.plans.location_sql import ENRICH_LISTINGS
from morada.plans.preparation_sql import MODELLING_ROWS
from morada.plans.stages import build_modelling_rows
from tests.support import make_df, run_sql, collect_tuples


@pytest.fixture(scope="module")
def markets(data_dir) -> dict[str, pd.DataFrame]:
    pdf = run_sql(
        data_dir, f"FROM ({MODELLING_ROWS}) JOIN ({ENRICH_LISTINGS}) USING (listing_id)"
    ).to_pandas()
    pdf = pdf.assign(
        **{
            f"log_{name}": np.log1p(pdf[name])
            for name in ("metro_m", "escolas_m", "hospitais_m")
        }
    )
    return dict(iter(pdf.set_index("listing_id").groupby("transacao")))


def build_design_matrix(
    pdf: pd.DataFrame, train: pd.DataFrame, inputs: InputColumns = STRUCTURE
) -> pd.DataFrame:
    train_numeric, numeric = (
        frame[list(inputs.numeric)].fillna(0) for frame in (train, pdf)
    )
    one_hot = {
        f"{c}={category}": pdf[c] == category
        for c in inputs.categorical
        for category in train[c].dropna().unique()
    }
    scaled = (numeric - train_numeric.mean()) / train_numeric.std(ddof=0).replace(0, 1)
    return scaled.join(
        [pdf[list(inputs.flags)], pd.DataFrame({**one_hot, "intercept": 1}, pdf.index)]
    ).astype(float)


def solve(
    train: pd.DataFrame, alpha: float = 0.0, inputs: InputColumns = STRUCTURE
) -> pd.Series:
    x = build_design_matrix(train, train, inputs)
    penalty = np.sqrt(alpha) * np.eye(x.shape[1])[:-1]
    return pd.Series(
        np.linalg.lstsq(
            np.vstack([x, penalty]), np.pad(train.preco, (0, len(penalty)))
        )[0],
        x.columns,
    )


def predict(
    pdf: pd.DataFrame,
    train: pd.DataFrame,
    alpha: float = 0.0,
    inputs: InputColumns = STRUCTURE,
) -> pd.Series:
    return build_design_matrix(pdf, train, inputs) @ solve(train, alpha, inputs)


def scores(
    pdf: pd.DataFrame, predictions: pd.Series
) -> tuple[float, float, float, float]:
    abs_errors = (predictions - pdf.preco).abs()
    mse = (abs_errors**2).mean()
    return (
        abs_errors.mean(),
        mse**0.5,
        1 - mse / pdf.preco.var(ddof=0),
        100 * (abs_errors / pdf.preco).mean(),
    )


def held_out(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return pdf[pdf.split == "test"], pdf[pdf.split == "train"]


def scores_by_fold(train: pd.DataFrame, alpha: float) -> np.ndarray:
    return np.array(
        [
            scores(pdf, predict(pdf, train[train.fold != fold], alpha))
            for fold, pdf in train.groupby("fold")
        ]
    )


def test_location_ablation(spark, data_dir, markets):
    feature_sets = {
        "structure": STRUCTURE,
        "location": LOCATION,
        "both": STRUCTURE + LOCATION,
    }
    results = studies.location_feature_ablation(spark, data_dir).collect()
    assert len(results) == 3 * len(markets)
    for row in results:
        test, train = held_out(markets[row.transacao])
        expected = scores(
            test, predict(test, train, inputs=feature_sets[row.feature_set])
        )
        assert (row.test_rows, row.mae, row.rmse, row.r2) == pytest.approx(
            (len(test), *expected[:3])
        )


def test_benchmark_is_exact_for_linear_models_and_all_models_beat_mean_baseline(
    spark, data_dir, markets, out
):
    results = studies.benchmark_price_models(spark, data_dir, out).collect()
    assert (len(results), sum(row.is_best for row in results)) == (
        5 * len(markets),
        len(markets),
    )
    for row in results:
        test, train = held_out(markets[row.transacao])
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.mae < 0.8 * (test.preco - train.preco.mean()).abs().mean()
        if row.model in ("linear", "ridge"):
            predictions = predict(
                test, train, float(row.model == "ridge"), STRUCTURE + LOCATION
            )
            assert (row.mae, row.rmse, row.r2, row.mape) == pytest.approx(
                scores(test, predictions)
            )


def test_best_value_listings(spark, data_dir, markets):
    scored = pd.concat(
        pdf.assign(prediction=predict(pdf, held_out(pdf)[1], 1.0))
        for pdf in markets.values()
    )
    underpriced = scored.query("prediction > preco").eval(
        "discount = 1 - preco / prediction"
    )
    ordered = underpriced.round({"discount": 9}).sort_values(
        ["discount", "listing_id"], ascending=[False, True]
    )
    ranks = ordered.groupby(["transacao", "tipo"]).cumcount() + 1
    assert (
        dict(
            collect_tuples(
                studies.best_value_listings(spark, data_dir), "listing_id", "place"
            )
        )
        == ranks[ranks <= 20].to_dict()
    )


def test_permutation_importance_matches_uniform_shuffling(spark, data_dir, markets):
    results = studies.permutation_importance(spark, data_dir).collect()
    assert len(results) == len(STRUCTURE.columns) * len(markets)
    rng = np.random.default_rng(0)
    for row in results:
        test, train = held_out(markets[row.transacao])
        terms = build_design_matrix(test, train) * solve(train)
        errors, contribution = (
            terms.sum(axis=1) - test.preco
        ).to_numpy(), terms.filter(regex=f"^{row.feature}(=|$)").sum(axis=1)
        permuted_errors = (
            errors
            - contribution.to_numpy()
            + np.array([rng.permutation(contribution) for _ in range(2000)])
        )
        r2_drops = (permuted_errors**2 - errors**2).mean(axis=1) / test.preco.var(
            ddof=0
        )
        assert row.baseline_r2 == pytest.approx(scores(test, terms.sum(axis=1))[2])
        assert abs(row.importance - r2_drops.mean()) <= 4 * r2_drops.std() / 5**0.5


def test_preprocessor_fits_on_training_rows_only(spark, out):
    schema = "transacao string, id int, size double, fixed double, kind string"
    train_df = make_df(
        spark,
        schema,
        [("a", 1, None, 0.1, "é"), ("a", 2, 4.0, 0.1, "Z"), ("b", 3, 1.0, 0.1, None)],
    )
    test_df = make_df(
        spark,
        schema,
        [
            ("a", 4, 6.0, 0.1, "é"),
            ("a", 5, None, 1.1, "new"),
            ("b", 6, 3.0, 0.1, "Z"),
            ("c", 7, 1.0, 1.0, "Z"),
        ],
    )
    fitted = Preprocessor.fit(
        train_df, InputColumns(numeric=("size", "fixed"), categorical=("kind",))
    )
    fitted.save(out)
    loaded = Preprocessor.load(spark, out)
    assert (loaded.inputs, collect_tuples(loaded.table)) == (
        fitted.inputs,
        collect_tuples(fitted.table),
    )
    assert collect_tuples(loaded.dictionary) == collect_tuples(fitted.dictionary)
    feature_layout = collect_tuples(
        fitted.with_layout(test_df.where("id = 4")), "position", "feature"
    )
    assert feature_layout == list(enumerate(["size", "fixed", "kind=Z", "kind=é"]))
    assert collect_tuples(fitted.assemble(test_df), "id", "features") == [
        (4, [2, 0, 0, 1]),
        (5, [-1, 1, 0, 0]),
        (6, [2, 0]),
    ]


def test_saved_pipeline_reproduces_stored_vectors(spark, tiny_dir, out):
    preparation.assemble_features(spark, tiny_dir, out)
    transformed_df = load_pipeline(spark, f"{out}/pipeline").transform(
        build_modelling_rows(spark, tiny_dir)
    )
    stored_df = spark.read.parquet(f"{out}/vectors.parquet")
    assert collect_tuples(
        transformed_df, "listing_id", "features", "preco"
    ) == collect_tuples(stored_df, "listing_id", "features", "label")


def test_moments_merge_across_partitions_with_constant_and_collinear_features(spark):
    df = spark.range(0, 500, 1, 11).selectExpr(
        "array(1e9 + id, 0.1D, id % 2, 1 - id % 2) AS features",
        "3D * id + id % 2 AS preco",
    )
    [moments] = gather_moments(df, []).values()
    model = moments.solve()
    assert (moments.rows, model.weights[1]) == (500, 0.0)
    assert (
        model.weights[0],
        model.weights[2] - model.weights[3],
        moments.r2(model),
    ) == pytest.approx((3, 1, 1))


def test_negative_alpha_is_rejected():
    with pytest.raises(ValueError, match="alpha"):
        Linear(alpha=-1)
