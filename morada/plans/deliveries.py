"""Jobs for ingesting landing files: JSON dumps, house price CSV files and shapefiles.

Files are read from the `landing_files` table or, if it does not exist, from a directory of the same name.
Dumps and shapefiles larger than `block_bytes` are split across multiple tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from morada.functions.geometry import first_vertex, vertex_count
from morada.functions.sql import comma_separated, to_named_columns
from morada.models.moments import gather_moments
from morada.operators.layers import reproject_to_degrees
from morada.operators.mapping import add_label, drop_excluded_attributes
from morada.operators.normalization import RENT, normalize_records
from morada.session import resolve_output_dir, create_small_df
from morada.sources import json_dumps, price_csv, shapefiles
from morada.sources.folders import exists
from morada.sources.landing import BLOCK_BYTES, find_landing_folder, read_landing_files
from morada.sources.tables import write_table


def scan_json_records(
    spark: SparkSession, data_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Report whether each JSON dump is valid, with its record, distinct URL and payload counts."""
    dumps = json_dumps.read_dumps(
        read_landing_files(spark, data_dir, "dumps", block_bytes)
    )
    records = dumps.selectExpr(
        "path", "transacao", "reason IS NULL AS valid", "explode_outer(records) AS it"
    )
    count_exprs = {
        "records": "count(it)",
        "urls": "count(DISTINCT coalesce(it.url_imovel, it.url))",
        "with_payload": f"count(if(transacao = '{RENT}', it.content, it.conteudo))",
    }
    return records.groupBy("path", "transacao", "valid").agg(
        *to_named_columns(
            **{name: f"if(valid, {expr}, NULL)" for name, expr in count_exprs.items()}
        )
    )


def load_json_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Load the JSON dumps into the normalized `listings` table and record invalid files in `malformed_dumps`."""
    out = resolve_output_dir(spark, out_dir)
    dumps = json_dumps.read_dumps(
        read_landing_files(spark, data_dir, "dumps", block_bytes)
    )
    write_table(json_dumps.malformed_dumps(dumps), out, "malformed_dumps")
    listings = normalize_records(
        json_dumps.explode_dump_records(dumps), ["path", "record_no", "transacao"]
    )
    return write_table(listings, out, "listings", ["transacao"])


def scan_training_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the house price CSV files, writing lines that do not match the schema to `invalid_lines`."""
    parsed = _read_house_prices(spark, data_dir)
    write_table(
        price_csv.invalid_lines(parsed),
        resolve_output_dir(spark, out_dir),
        "invalid_lines",
    )
    return price_csv.filter_valid_houses(parsed)


def house_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least squares regression directly on the house price CSV files and return its coefficients."""
    feature_exprs = {
        name: name
        for name in price_csv.HOUSE_FIELDS
        if name not in ("price", "furnishingstatus")
    }
    feature_exprs |= {
        status: f"furnishingstatus = '{status}'"
        for status in ("furnished", "semi-furnished")
    }
    houses = price_csv.filter_valid_houses(
        _read_house_prices(spark, data_dir)
    ).selectExpr(
        "double(price) AS price",
        f"array({comma_separated(f'double({expr})' for expr in feature_exprs.values())}) AS features",
    )
    terms = []
    for moments in gather_moments(houses, [], "price").values():
        model = moments.solve()
        weights = zip(
            ["intercept", *feature_exprs],
            [model.intercept, *model.weights],
            strict=True,
        )
        terms = [
            {"term": term, "weight": weight, "n": moments.rows, "r2": moments.r2(model)}
            for term, weight in weights
        ]
    return create_small_df(
        spark, terms, "term string, weight double, n bigint, r2 double"
    )


def ingest_geo_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Load the shapefiles, reproject them to longitude and latitude, and return a summary of each feature.

    Writes full geometries and attributes to `features`, partitioned by layer, and invalid shapefile
    sets to `rejected_sets`.
    """
    out = resolve_output_dir(spark, out_dir)
    shapefile_sets = shapefiles.decode_shapefiles(
        read_landing_files(spark, data_dir, "layers", block_bytes)
    )
    write_table(shapefiles.rejected_sets(shapefile_sets), out, "rejected_sets")
    features = drop_excluded_attributes(
        reproject_to_degrees(shapefiles.explode_shapefile_features(shapefile_sets))
    )
    return add_label(write_table(features, out, "features", ["layer"])).selectExpr(
        "source",
        "record_no",
        "layer",
        "srid",
        "kind",
        "if(kind = 'polygon', bigint(size(geometry)), 0) AS rings",
        f"{vertex_count('geometry')} AS vertices",
        f"{first_vertex('geometry')}.x AS longitude",
        f"{first_vertex('geometry')}.y AS latitude",
        "label",
    )


def _read_house_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    if (folder := find_landing_folder(spark, data_dir)) and exists(
        spark, f"{folder}/prices"
    ):
        return price_csv.parse_houses(price_csv.read_lines(spark, f"{folder}/prices"))
    return price_csv.parse_houses(
        price_csv.extract_data_lines(
            read_landing_files(spark, data_dir, "prices").files
        )
    )
