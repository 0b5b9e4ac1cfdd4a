"""Jobs that profile raw detail records and parse them into typed listings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from morada.functions.parsing import (
    parse_area,
    parse_count,
    parse_count_or_zero,
    parse_flag,
    parse_money,
)
from morada.functions.sql import with_columns
from morada.operators import profiling
from morada.operators.normalization import (
    LISTING_FIELDS,
    RECORD_URL,
    classify_listings,
    get_columns_by_rule,
    conform_records,
    normalize_records,
    parse_columns,
)
from morada.session import resolve_output_dir
from morada.sources.tables import read_table, write_table


def normalize_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    area_thousands: bool = False,
) -> DataFrame:
    """Parse each record into the twenty-column listing schema, and write `listings`, partitioned by market."""
    listings = normalize_records(
        read_table(spark, data_dir, "detail_records"), area_thousands=area_thousands
    )
    return write_table(
        listings, resolve_output_dir(spark, out_dir), "listings", ["transacao"]
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform rent and sale records to a common schema of unparsed string columns."""
    return conform_records(read_table(spark, data_dir, "detail_records")).select(
        "record_id", "url", *LISTING_FIELDS
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested records to one row per field, keyed by its dotted, lower-case column name."""
    records = read_table(spark, data_dir, "detail_records").select(
        "record_id", "url_imovel", "url", "content", "conteudo"
    )
    return profiling.flatten_cells(records, ["record_id"])


def record_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key in the scraped payloads, with its frequency and when it was first and last seen."""
    return profiling.build_key_catalog(read_table(spark, data_dir, "detail_records"))


def field_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, parsed and rejected values in each numeric listing column."""
    return profiling.audit_parsing(read_table(spark, data_dir, "detail_records"))


def classify_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's property type and use from its URL."""
    urls = read_table(spark, data_dir, "detail_records").selectExpr(
        "record_id", f"{RECORD_URL} AS url"
    )
    return classify_listings(urls).select("record_id", "url", "finalidade", "tipo")


def clean_area_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse floor areas with dots as decimal points and as thousands separators, to fix areas of 1,000+ sq m."""
    raw_areas = conform_records(
        read_table(spark, data_dir, "detail_records")
    ).selectExpr("record_id", "area AS raw")
    return with_columns(
        raw_areas,
        area=parse_area("raw"),
        area_thousands=parse_area("raw", thousands=True),
    )


def clean_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's price, condominium fee and property tax."""
    return _parse_columns_by_rule(spark, data_dir, parse_money)


def clean_count_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's floor number and its bedroom, suite and bathroom counts."""
    return _parse_columns_by_rule(spark, data_dir, parse_count)


def clean_count_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's parking space count, defaulting to zero when it is missing or unparseable."""
    return _parse_columns_by_rule(spark, data_dir, parse_count_or_zero)


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's amenity strings to boolean flags."""
    return _parse_columns_by_rule(spark, data_dir, parse_flag)


def _parse_columns_by_rule(
    spark: SparkSession, data_dir: str, rule: Callable[[str], str]
) -> DataFrame:
    columns = get_columns_by_rule(rule)
    raw_values = conform_records(read_table(spark, data_dir, "detail_records")).select(
        "record_id", *columns
    )
    return parse_columns(raw_values, dict.fromkeys(columns, rule))
