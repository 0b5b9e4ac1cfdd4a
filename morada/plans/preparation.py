"""Data preparation and feature engineering jobs for the price models."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from morada.models.dataset import SPLIT_SEED, TEST_ONE_IN, assign_split
from morada.models.evaluation import compute_correlations
from morada.models.features import STRUCTURE, InputColumns, Preprocessor
from morada.models.pipeline import InputPreparer, save_pipeline
from morada.plans.stages import build_modelling_rows, screen_stored_listings
from morada.session import run_concurrently, resolve_output_dir
from morada.sources.tables import read_table, write_table


def prepare_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicates, incomplete rows and outliers, then assign a deterministic hold-out split and five folds.

    Writes the full `listings` table, partitioned by market and split, and `funnel` with each market's row
    counts before and after cleaning.
    """
    out = resolve_output_dir(spark, out_dir)
    screening = screen_stored_listings(spark, data_dir)
    prepared, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                assign_split(screening.clean()), out, "listings", ["transacao", "split"]
            ),
            lambda: write_table(
                screening.funnel(read_table(spark, data_dir, "located_listings")),
                out,
                "funnel",
            ),
        ],
    )
    return prepared.select(
        "listing_id", "transacao", "url", "preco", "area", "split", "fold"
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = SPLIT_SEED,
    test_one_in: int = TEST_ONE_IN,
) -> DataFrame:
    """Assign each stored row with a URL to the train or test split. Rows with the same URL get the same split."""
    listings = read_table(spark, data_dir, "located_listings").where("url IS NOT NULL")
    return assign_split(
        listings.select("listing_id", "transacao", "url"),
        seed=seed,
        test_one_in=test_one_in,
    )


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise numeric features using per-market training statistics, and save those as `preparation`."""
    listings, preprocessor = _fit_and_save(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir),
        InputColumns(numeric=STRUCTURE.numeric),
    )
    return preprocessor.standardize(listings).select(
        "listing_id", "transacao", "split", *STRUCTURE.numeric
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode property use and type with the categories seen in training, and save those as `categories`."""
    inputs = InputColumns(categorical=("finalidade", "tipo"))
    listings, preprocessor = _fit_and_save(
        spark, data_dir, resolve_output_dir(spark, out_dir), inputs
    )
    return preprocessor.indicators(listings, "listing_id")


def assemble_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble each listing's feature vector and return it in long format, one row per listing and feature.

    Writes `vectors`, with sparse `features` and the price as `label` for Spark ML, and the fitted `pipeline`.
    """
    out = resolve_output_dir(spark, out_dir)
    listings = build_modelling_rows(spark, data_dir)
    pipeline_model = Pipeline(stages=[InputPreparer()]).fit(
        listings.where("split = 'train'")
    )
    save_pipeline(spark, pipeline_model, f"{out}/pipeline")
    labelled = pipeline_model.transform(listings).selectExpr(
        "listing_id", "transacao", "split", "fold", "features", "preco AS label"
    )
    vectors = write_table(labelled, out, "vectors", ["transacao"]).withColumn(
        "features", unwrap_udt("features")
    )
    value_expr = "coalesce(get(features.values, int(array_position(features.indices, position)) - 1), 0D) AS value"
    entries = pipeline_model.stages[0].preparation.with_layout(vectors)
    return entries.selectExpr(
        "listing_id",
        "transacao",
        "split",
        "bigint(position) AS position",
        "feature",
        value_expr,
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the price and numeric attributes of cleaned listings, per market."""
    columns = ["preco", *STRUCTURE.numeric, "valor_condominio", "iptu"]
    return compute_correlations(
        screen_stored_listings(spark, data_dir, columns).clean(), columns
    )


def _fit_and_save(
    spark: SparkSession, data_dir: str, out: str, inputs: InputColumns
) -> tuple[DataFrame, Preprocessor]:
    listings = build_modelling_rows(spark, data_dir, inputs.columns)
    preprocessor = Preprocessor.fit(listings.where("split = 'train'"), inputs)
    preprocessor.save(out)
    return listings, preprocessor
