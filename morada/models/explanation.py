"""Global feature importance and per-prediction explanations for price models.

Both methods build perturbed feature vectors in Spark and score them with the model, so they are model-agnostic.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from morada.functions import metrics
from morada.functions.sql import with_columns, literal_array, to_named_columns
from morada.models.base import Regressor
from morada.models.dataset import Dataset
from morada.models.evaluation import predict_with_each
from morada.models.features import Preprocessor
from morada.models.vectors import split_table
from morada.operators.partitioning import ensure_min_partitions
from morada.operators.sequences import OrderedGroups
from morada.session import create_small_df


def shuffle_importance(
    df: DataFrame,
    preprocessor: Preprocessor,
    regressor: Regressor,
    num_repeats: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Compute permutation importance: the drop in R² when an input column is permuted within a market.

    Each permutation joins two random orderings of the rows on row number. This permutes the whole market
    uniformly without moving it into a single task. A categorical input's one-hot features are permuted together.
    """
    columns = preprocessor.inputs.columns
    repeated_df = df.selectExpr(
        "transacao",
        "url",
        "preco",
        "features",
        f"explode(sequence(0, {num_repeats})) AS repeat",
    )
    repeated_df = with_columns(repeated_df, draw=f"xxhash64(url, repeat, {seed})")
    numbered_df = (
        OrderedGroups.of(repeated_df, ["transacao", "repeat"], ["draw", "url"])
        .with_position("seat")
        .rows()
    )
    baseline_df = regressor.predict(numbered_df.where("repeat = 0")).selectExpr(
        "transacao", "seat", "preco", "features AS own", "prediction AS unshuffled"
    )
    replacements_df = numbered_df.where("repeat > 0").selectExpr(
        "transacao", "seat", "repeat", "features AS donated"
    )
    paired_df = preprocessor.with_sources(
        baseline_df.join(replacements_df, ["transacao", "seat"])
    )
    permuted_df = with_columns(
        with_columns(paired_df, moved=f"explode(sequence(0, {len(columns) - 1}))"),
        features="transform(own, (value, i) -> if(sources[i] = moved, donated[i], value))",
    )
    mse_increase = "avg(pow(prediction - preco, 2) - pow(unshuffled - preco, 2))"
    scored_df = regressor.predict(
        permuted_df.select(
            "transacao", "moved", "repeat", "preco", "unshuffled", "features"
        )
    )
    r2_drops_df = scored_df.groupBy("transacao", "moved", "repeat").agg(
        *to_named_columns(
            baseline=metrics.r2("preco", "unshuffled"),
            loss=f"try_divide({mse_increase}, var_pop(preco))",
        )
    )
    by_feature = r2_drops_df.where("baseline IS NOT NULL").groupBy(
        "transacao", *to_named_columns(feature=f"{literal_array(columns)}[moved]")
    )
    return by_feature.agg(
        *to_named_columns(
            baseline_r2="max(baseline)",
            importance="avg(loss)",
            importance_sd="stddev_pop(loss)",
        )
    )


def compute_shapley_values(
    df: DataFrame,
    dataset: Dataset,
    regressors: Mapping[str, Regressor],
    num_permutation_pairs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Decompose each prediction into the baseline listing's price, `base_price`, and one contribution per input.

    The contributions are sampled Shapley values (Štrumbelj and Kononenko, 2014). The inputs of the market's
    baseline listing are replaced with the actual values one at a time, and the resulting price change is attributed
    to that input. Contributions are averaged over random permutations and their reverses (antithetic sampling).
    The base price and the contributions sum to `prediction` regardless of the number of permutations.
    """
    columns = dataset.preparation.inputs.columns
    num_permutations = 2 * num_permutation_pairs
    num_inputs = len(columns)
    df = ensure_min_partitions(df.select("listing_id", "transacao", "url", "features"))
    df = dataset.preparation.with_sources(df).join(
        broadcast(_build_baseline_listings(dataset)), "transacao"
    )
    sort_keys = f"transform(sequence(0, {num_inputs - 1}), source -> struct(xxhash64(url, walk DIV 2, source, {seed}), source))"
    permutations_df = with_columns(
        with_columns(df, walk=f"explode(sequence(0, {num_permutations - 1}))"),
        route=f"sort_array({sort_keys}).source",
    )
    permutations_df = with_columns(
        permutations_df, route="if(walk % 2 = 0, route, reverse(route))"
    )
    permutations_df = with_columns(
        permutations_df,
        turns="transform(sources, source -> array_position(route, source))",
    )
    steps_df = with_columns(
        permutations_df, step=f"explode(sequence(0, {num_inputs}))"
    ).selectExpr(
        "listing_id",
        "transacao",
        "get(route, step - 1) AS reached_by",
        "get(route, step) AS left_by",
        "transform(features, (value, i) -> if(turns[i] <= step, value, typical[i])) AS features",
    )
    contribution_exprs = [
        f"(sum(if(reached_by = {i}, prediction, 0)) - sum(if(left_by = {i}, prediction, 0))) / {num_permutations}"
        for i in range(num_inputs)
    ]
    explanations = predict_with_each(steps_df, regressors).groupBy(
        "listing_id", "transacao", "model"
    )
    explanations = explanations.agg(
        *to_named_columns(
            base_price="max(if(reached_by IS NULL, prediction, NULL))",
            estimate="max(if(left_by IS NULL, prediction, NULL))",
            shares=f"map_from_arrays({literal_array(columns)}, array({', '.join(contribution_exprs)}))",
        )
    )
    return explanations.selectExpr(
        "listing_id",
        "transacao",
        "model",
        "explode(shares) AS (feature, contribution)",
        "base_price",
        "estimate AS prediction",
    )


def _build_baseline_listings(dataset: Dataset) -> DataFrame:
    """Build each market's `typical` vector from the mean of numeric inputs and the mode of flags and categories."""
    inputs = dataset.preparation.inputs
    sources_by_market = dataset.preparation.feature_sources()
    baselines = []
    exploded_df = dataset.train.selectExpr(
        "transacao", "posexplode(features) AS (position, value)"
    )
    means_table = (
        exploded_df.groupBy("transacao", "position")
        .agg(*to_named_columns(mean="avg(value)"))
        .toArrow()
        .sort_by("position")
    )
    for (market,), market_table in split_table(means_table, ["transacao"]):
        means = market_table["mean"].to_numpy()
        sources = np.array(sources_by_market[market])
        vector = np.where(sources < len(inputs.numeric), means, means.round())
        for source in set(sources[len(inputs.numeric) + len(inputs.flags) :]):
            vector[np.argmax(np.where(sources == source, means, -1))] = 1.0
        baselines.append({"transacao": market, "typical": vector.tolist()})
    return create_small_df(
        dataset.rows.sparkSession, baselines, "transacao string, typical array<double>"
    )
