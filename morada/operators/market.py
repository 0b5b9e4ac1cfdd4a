"""Compute market statistics from listings: median prices, price trends and neighbourhood profiles."""

from pyspark.sql import DataFrame

from morada.functions.dates import to_local_date
from morada.functions.parsing import UNIDENTIFIED
from morada.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    to_named_columns,
)
from morada.operators.cleaning import IS_PRICED
from morada.operators.enrichment import add_areas
from morada.operators.latest import keep_latest
from morada.operators.layers import SERVICE_LAYERS, load_valid_features, to_points
from morada.operators.normalization import RENT, SALE
from morada.operators.quantiles import exact_quantiles, median
from morada.operators.sequences import OrderedGroups
from morada.session import materialize


def summarize_prices(listings: DataFrame) -> DataFrame:
    """Compute the exact median price, area and price per square metre by market, property use and property type."""
    group_keys = ["transacao", "finalidade", "tipo"]
    projected = materialize(
        listings.fillna({"tipo": UNIDENTIFIED}).select(*group_keys, "preco", "area")
    )
    priced = with_columns(projected.where(IS_PRICED), preco_m2="preco / area")
    medians = {
        f"median_{column}": median(column) for column in ("preco", "area", "preco_m2")
    }
    return exact_quantiles(priced, group_keys, medians, listings="count(*)")


def compute_monthly_price_trend(listings: DataFrame) -> DataFrame:
    """Compute the median price per square metre by `bairro`, market and month, with its month-over-month change.

    Adverts are deduplicated to their latest price in each month.
    """
    priced = with_columns_no_pushdown(
        listings.dropna(subset=["url", "bairro"]), preco="preco", area="area"
    ).where(IS_PRICED)
    priced = with_columns(
        priced,
        month=f"trunc({to_local_date('scraped_at')}, 'MONTH')",
        preco_m2="preco / area",
    )
    group_keys = ["bairro", "transacao", "month"]
    latest_prices = materialize(
        keep_latest(priced, ["url", "month"], ["scraped_at", "record_id"]).select(
            *group_keys, "preco_m2"
        )
    )
    monthly_medians = exact_quantiles(
        latest_prices,
        group_keys,
        {"median_preco_m2": median("preco_m2")},
        listings="count(*)",
    )
    window = "OVER (PARTITION BY bairro, transacao ORDER BY month)"
    growth_rate = f"try_divide(median_preco_m2, lag(median_preco_m2) {window}) - 1"
    return with_columns(
        monthly_medians,
        change=f"CASE WHEN lag(month) {window} = add_months(month, -1) THEN {growth_rate} END",
    )


def build_price_history(listings: DataFrame) -> DataFrame:
    """Return one row per price change between consecutive scrapes of an advert, numbered from 1."""
    priced = with_columns_no_pushdown(
        listings.where("url IS NOT NULL"), preco="preco"
    ).where("preco > 0")
    scrapes = priced.select("record_id", "url", "scraped_at", "preco")
    history = OrderedGroups.of(
        scrapes, ["url"], ["scraped_at", "record_id"]
    ).with_previous("preco", "previous_preco")
    changes = history.where("preco != previous_preco").with_position("position").rows()
    return changes.selectExpr(
        "record_id",
        "url",
        "scraped_at",
        "position + 1 AS change_no",
        "previous_preco",
        "preco",
        "preco / previous_preco - 1 AS change",
    )


def approximate_market_stats(listings: DataFrame) -> DataFrame:
    """Estimate distinct advert counts and price-per-square-metre quantiles by `bairro` and market in a single pass.

    The sketches have a fixed size. The count has a standard error under 1%, and the quantile rank error is at most 0.1%.
    """
    with_unit_price = with_columns(
        listings.where("bairro IS NOT NULL"),
        preco_m2=f"CASE WHEN {IS_PRICED} THEN preco / area END",
    )
    stats = with_unit_price.groupBy("bairro", "transacao").agg(
        *to_named_columns(
            records="count(*)",
            priced="count(preco_m2)",
            adverts="hll_sketch_estimate(hll_sketch_agg(nvl2(url, xxhash64(url), NULL), 14))",
            quantiles="percentile_approx(preco_m2, array(0.1, 0.5, 0.9), 1000)",
        )
    )
    return with_columns(
        stats, p10_m2="quantiles[0]", p50_m2="quantiles[1]", p90_m2="quantiles[2]"
    ).drop("quantiles")


def profile_neighbourhoods(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Compute service and listing counts, median prices per square metre and gross rental yield per neighbourhood."""
    listing_points = listings.selectExpr(
        "listing_id AS point_id",
        "longitude",
        "latitude",
        f"if(transacao = '{RENT}', preco / area, NULL) AS rent",
        f"if(transacao = '{SALE}', preco / area, NULL) AS sale",
    )
    service_points = to_points(
        load_valid_features(features, SERVICE_LAYERS)
    ).withColumnRenamed("feature_id", "point_id")
    points = add_areas(
        listing_points.unionByName(service_points, allowMissingColumns=True),
        features,
        "point_id",
        ["bairros"],
    )
    matched_points = materialize(
        points.where("bairro_id IS NOT NULL").select(
            "bairro_id", "layer", "rent", "sale"
        )
    )
    count_exprs = {layer: f"count_if(layer = '{layer}')" for layer in SERVICE_LAYERS}
    count_exprs |= {"rent_listings": "count(rent)", "sale_listings": "count(sale)"}
    stats = exact_quantiles(
        matched_points,
        ["bairro_id"],
        {"rent_m2": median("rent"), "sale_m2": median("sale")},
        **count_exprs,
    )
    neighbourhoods = load_valid_features(features, ["bairros"]).selectExpr(
        "feature_id AS bairro_id", "attributes['nome'] AS nome"
    )
    profiles = neighbourhoods.join(stats, "bairro_id", "left").fillna(
        0, subset=list(count_exprs)
    )
    return with_columns(profiles, gross_yield="try_divide(12 * rent_m2, sale_m2)")
