"""Jobs for model comparison, model explainability and asking price analysis."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, literal, to_named_columns
from morada.models.base import Learner
from morada.models.dataset import Dataset, assign_split
from morada.models.embedding import Embedding
from morada.models.evaluation import (
    fit_all,
    mark_best,
    predict_with_each,
    score,
    score_across_seeds,
)
from morada.models.explanation import compute_shapley_values, shuffle_importance
from morada.models.features import LOCATION, STRUCTURE, InputColumns, add_log_distances
from morada.models.least_squares import Problem, SufficientStatistics
from morada.models.linear import Linear, predict_linear
from morada.models.pipeline import (
    BoostingRegressor,
    ForestRegressor,
    InputPreparer,
    NetworkRegressor,
    PriceLevelEncoder,
    RidgeRegressor,
    save_pipeline,
)
from morada.models.price_levels import PriceLevels, level_of
from morada.models.price_model import MODEL_FAMILIES, save_models
from morada.models.tuning import refit_winners
from morada.models.vectors import COMPACT_VECTOR_COLUMNS
from morada.operators.comparables import ALIKE, add_comparables
from morada.operators.enrichment import add_location_features
from morada.operators.geocoding import ADDRESS_PARTS, with_address_parts
from morada.operators.joins import join_summary
from morada.plans.stages import (
    build_enriched_dataset,
    build_modelling_rows,
    screen_records,
    build_structure_dataset,
)
from morada.session import materialize, resolve_output_dir
from morada.sources.tables import (
    materialize_and_union,
    fingerprint_inputs,
    read_table,
    load_or_build_table,
    stage,
    write_table,
)

_VECTOR = ("features", *COMPACT_VECTOR_COLUMNS)
_STUDY_TABLES = ("detail_records", "gazetteer", "geo_features")
_NONLINEAR_FAMILIES = {
    name: MODEL_FAMILIES[name] for name in ("forest", "boosted", "network")
}


def price_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    families: Mapping[str, Learner] = MODEL_FAMILIES,
) -> DataFrame:
    """Run the end-to-end study from raw records and predict test set prices with each market's best model family.

    The stages write `funnel` and `clean_listings`, `enriched_listings`, `validation_scores`, and the
    selected `models/` and their `predictions`. Rerunning with the same `out_dir` skips stages that
    already completed with the same input files and families.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    input_fingerprint = fingerprint_inputs(spark, data_dir, _STUDY_TABLES)
    settings = f"{input_fingerprint}, fitted by {sorted(families.items())}"

    def clean_listings() -> DataFrame:
        screening = screen_records(spark, data_dir)
        write_table(
            screening.funnel(read_table(spark, data_dir, "detail_records")),
            output_dir,
            "funnel",
        )
        return assign_split(screening.clean())

    def enrich_listings() -> DataFrame:
        listings = load_or_build_table(
            spark, output_dir, "clean_listings", input_fingerprint, clean_listings
        )
        return add_location_features(
            listings, read_table(spark, data_dir, "geo_features"), "record_id"
        )

    @cache
    def get_dataset() -> Dataset:
        enriched_df = load_or_build_table(
            spark, output_dir, "enriched_listings", input_fingerprint, enrich_listings
        )
        return Dataset.of(add_log_distances(enriched_df), STRUCTURE + LOCATION)

    def validate(part: Dataset) -> DataFrame:
        predictions = predict_with_each(
            part.validation, fit_all(part.fitting, families)
        )
        return mark_best(
            score(predictions, ["transacao", "model"]), ["transacao"], "mae", ["model"]
        )

    def predict(part: Dataset) -> DataFrame:
        scores = load_or_build_table(
            spark,
            output_dir,
            "validation_scores",
            settings,
            lambda: get_dataset().in_groups(validate),
        )
        best_scores = scores.where("is_best").join(
            part.preparation.table, "transacao", "left_semi"
        )
        best_models = refit_winners(
            part.train,
            dict(best_scores.select("transacao", "model").collect()),
            families,
        )
        save_models(output_dir, part, best_models)
        return predict_with_each(part.test, best_models).select(
            "url", "transacao", "preco", "model", "prediction"
        )

    return load_or_build_table(
        spark,
        output_dir,
        "predictions",
        settings,
        lambda: get_dataset().in_groups(predict),
    )


def benchmark_price_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    families: Mapping[str, Learner] = MODEL_FAMILIES,
) -> DataFrame:
    """Compare the five model families on held-out, enriched listings.

    Writes the `models/`, their test `predictions` and the `comparison`.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    dataset = build_enriched_dataset(spark, data_dir)

    def predict(part: Dataset) -> DataFrame:
        models = fit_all(part.train, families)
        save_models(output_dir, part, models)
        return predict_with_each(part.test, models).select(
            "listing_id", "transacao", "model", "preco", "prediction"
        )

    predictions = dataset.in_groups(predict)
    scores = score(
        write_table(predictions, output_dir, "predictions"),
        ["transacao", "model"],
        "test_rows",
    )
    comparison_df = scores.join(
        dataset.train.groupBy("transacao").count(), "transacao"
    ).selectExpr(
        "transacao",
        "model",
        "count AS train_rows",
        "test_rows",
        "mae",
        "rmse",
        "r2",
        "mape",
    )
    return write_table(
        mark_best(comparison_df, ["transacao"], "mae", ["model"]),
        output_dir,
        "comparison",
    )


def training_consistency(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[int] = (1, 2, 3),
    families: Mapping[str, Learner] = _NONLINEAR_FAMILIES,
) -> DataFrame:
    """Measure how the test error of random forests, boosted trees and neural networks varies across random seeds."""
    dataset = build_structure_dataset(spark, data_dir)
    scores = dataset.in_groups(
        lambda part: score_across_seeds(part.train, part.test, families, seeds)
    )
    return scores.drop("rmse", "mape")


def location_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of location by fitting OLS on structural features, location features, and both."""
    feature_sets = {
        "structure": STRUCTURE,
        "location": LOCATION,
        "both": STRUCTURE + LOCATION,
    }
    predictions = build_enriched_dataset(spark, data_dir).in_groups(
        lambda part: _predict_with_ols(part, feature_sets)
    )
    return score(predictions, ["transacao", "feature_set"], "test_rows").drop("mape")


def address_price_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    smoothing: float = PriceLevels.smoothing,
) -> DataFrame:
    """Fit price models on listing attributes and address text, without geocoding or map layers.

    Town, neighbourhood and street are target-encoded with `PriceLevels`. Returns test scores for each family
    and for the `ridge_without_address` baseline. Writes the `predictions` and saves each model under
    `pipelines/`. A saved pipeline can score any listings preprocessed with `with_address_parts`.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    base_columns = ["listing_id", "transacao", "preco"]
    listings = with_address_parts(
        build_modelling_rows(spark, data_dir, [*STRUCTURE.columns, "endereco"])
    )
    listings = stage(
        listings.select(
            *base_columns, "url", "split", *STRUCTURE.columns, *ADDRESS_PARTS
        )
    )

    def prepare_features(*stages: Estimator) -> tuple[PipelineModel, DataFrame]:
        preprocessor = Pipeline(stages=list(stages)).fit(
            listings.where("split = 'train'")
        )
        return preprocessor, materialize(
            preprocessor.transform(listings).select(
                *base_columns, "url", "split", *COMPACT_VECTOR_COLUMNS
            )
        )

    def fit_and_predict(
        name: str,
        regressor: Estimator,
        preprocessor: PipelineModel,
        features_df: DataFrame,
    ) -> DataFrame:
        model = regressor.fit(features_df.where("split = 'train'"))
        save_pipeline(
            spark,
            PipelineModel([*preprocessor.stages, model]),
            f"{output_dir}/pipelines/{name}",
        )
        predictions = model.transform(features_df.where("split = 'test'"))
        # Materialize the predictions so each model can be released before the next one is fitted.
        return stage(
            predictions.selectExpr(
                *base_columns, f"{literal(name)} AS model", "prediction"
            )
        )

    address_features = prepare_features(
        PriceLevelEncoder(inputCols=ADDRESS_PARTS, smoothing=smoothing),
        InputPreparer(numericCols=[*STRUCTURE.numeric, *map(level_of, ADDRESS_PARTS)]),
    )
    model_specs = [
        ("forest", ForestRegressor(), *address_features),
        ("boosted", BoostingRegressor(), *address_features),
        ("network", NetworkRegressor(), *address_features),
        ("ridge", RidgeRegressor(), *address_features),
        ("ridge_without_address", RidgeRegressor(), *prepare_features(InputPreparer())),
    ]
    predictions = reduce(
        DataFrame.union, (fit_and_predict(*spec) for spec in model_specs)
    )
    return score(
        write_table(predictions, output_dir, "predictions"),
        ["transacao", "model"],
        "test_rows",
    )


def embedding_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings: float
) -> DataFrame:
    """Compare a neural network with neighbourhood embeddings against a linear regression baseline.

    Returns each test listing's `prediction`, with its market's `mae` and the `linear_mae` of OLS on
    structural features. Passes `settings` to `Embedding`, and writes `models/embedding` and
    `neighbourhood_vectors`.
    """
    learner = Embedding(**settings)
    output_dir = resolve_output_dir(spark, out_dir)

    def fit_and_evaluate(part: Dataset) -> tuple[DataFrame, DataFrame, DataFrame]:
        models = learner.fit(part.train)
        save_models(output_dir, part, {"embedding": models})
        predictions = stage(
            models.predict(part.test).select(
                "listing_id", "transacao", "bairro_id", "preco", "prediction"
            )
        )
        errors, linear_errors = (
            df.groupBy("transacao").agg(
                *to_named_columns(**{name: "avg(abs(prediction - preco))"})
            )
            for name, df in {
                "mae": predictions,
                "linear_mae": _predict_with_ols(part, {"structure": STRUCTURE}),
            }.items()
        )
        return predictions, errors.join(linear_errors, "transacao"), models.vectors

    predictions, errors, embeddings = materialize_and_union(
        (fit_and_evaluate(part), part.is_last)
        for part in build_enriched_dataset(spark, data_dir).groups()
    )
    write_table(embeddings, output_dir, "neighbourhood_vectors")
    return join_summary(predictions, errors, ["transacao"], ["listing_id"]).select(
        *predictions.columns, "mae", "linear_mae"
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, family: str = "linear", repeats: int = 5
) -> DataFrame:
    """Measure the drop in test R-squared when each input feature is permuted."""
    learner = MODEL_FAMILIES[family]
    dataset = build_structure_dataset(spark, data_dir)
    return dataset.in_groups(
        lambda part: shuffle_importance(
            part.test, part.preparation, learner.fit(part.train), repeats
        )
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    order_pairs: int = 2,
    families: Mapping[str, Learner] = _NONLINEAR_FAMILIES,
) -> DataFrame:
    """Compute per-feature Shapley values, in reais, for each test prediction of the tree and neural network models."""
    dataset = build_enriched_dataset(spark, data_dir)
    return dataset.in_groups(
        lambda part: compute_shapley_values(
            part.test, part, fit_all(part.train, families), order_pairs
        )
    )


def best_value_listings(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the listings priced furthest below the ridge model's prediction, ranked per market and property type."""
    dataset = build_structure_dataset(spark, data_dir)
    predictions = dataset.in_groups(
        lambda part: Linear(alpha=1.0).fit(part.train).predict(part.rows).drop(*_VECTOR)
    )
    underpriced_df = with_columns(
        predictions.where("tipo IS NOT NULL AND prediction > preco"),
        discount="(prediction - preco) / prediction",
    )
    # Spark optimizes the rank filter into a window group limit that each task applies before the shuffle.
    ranked_df = with_columns(
        underpriced_df,
        place="row_number() OVER (PARTITION BY transacao, tipo ORDER BY discount DESC, listing_id)",
    )
    return ranked_df.where(f"place <= {int(top)}").selectExpr(
        "transacao",
        "tipo",
        "bigint(place) AS place",
        "listing_id",
        "url",
        "preco",
        "prediction",
        "discount",
    )


def comparable_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 10,
    radius_m: float = 1000.0,
) -> DataFrame:
    """Compare each clean listing's price with the nearest listings of the same market, type and bedroom count.

    `estimate` is the listing's area times the comparables' median price per square metre, and `price_ratio` is its
    price divided by that estimate. Both are null if there are no comparables. Writes each listing's `comparables`
    with their rank and distance.
    """
    listings = build_modelling_rows(spark, data_dir, ALIKE)
    required_columns = ["listing_id", *ALIKE, "preco", "area", "longitude", "latitude"]
    comparables_df = add_comparables(
        listings.select(*required_columns), count, radius_m
    )
    comparables_df = stage(
        comparables_df.select("listing_id", "transacao", "preco", "area", "comparables")
    )
    ranked_df = comparables_df.selectExpr(
        "listing_id", "posexplode(comparables) AS (position, it)"
    ).selectExpr(
        "listing_id",
        "position + 1L AS rank",
        "it.comparable_id",
        "it.distance_m",
        "it.area_gap",
        "it.preco_m2",
    )
    write_table(ranked_df, resolve_output_dir(spark, out_dir), "comparables")
    median_expr = "get(rates, int((size(rates) - 1) / 2)) / 2 + get(rates, int(size(rates) / 2)) / 2"
    estimates_df = with_columns(
        with_columns(comparables_df, rates="sort_array(comparables.preco_m2)"),
        estimate=f"area * ({median_expr})",
    )
    return estimates_df.selectExpr(
        "listing_id",
        "transacao",
        "preco",
        "bigint(size(rates)) AS comparables",
        "get(comparables, 0).comparable_id AS closest_id",
        "estimate",
        "try_divide(preco, estimate) AS price_ratio",
    )


def _predict_with_ols(
    part: Dataset, feature_sets: Mapping[str, InputColumns]
) -> DataFrame:
    """Return test set predictions for each `feature_set`, from an OLS model fitted on only those features."""
    columns = part.preparation.inputs.columns
    feature_sources = part.preparation.feature_sources()
    stats = SufficientStatistics.of(part.train)
    problems, labels = [], []
    for (market, _), moments in stats.moments.items():
        for name, inputs in feature_sets.items():
            feature_mask = [
                columns[source] in inputs.columns for source in feature_sources[market]
            ]
            num_narrow_features = len(moments.mean) - 1
            problems.append(
                Problem(
                    market,
                    using=feature_mask[:num_narrow_features],
                    using_wide=any(feature_mask[num_narrow_features:]),
                )
            )
            labels.append({"transacao": market, "feature_set": name})
    predictions = predict_linear(
        part.test,
        stats.solve(problems),
        labels,
        "transacao string, feature_set string",
        ["transacao"],
    )
    return predictions.drop(*_VECTOR)
