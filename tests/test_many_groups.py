"""Tests that any number of markets, categories and stored networks is processed in bounded batches."""

import hashlib
from pathlib import Path

import pytest

from morada.models import features
from morada.models.features import InputColumns, Preprocessor
from morada.operators import joins
from morada.operators.outliers import trim_until_stable
from morada.plans import preparation
from tests.support import collect_tuples


def make_market_listings(markets: int, rows: int = 30) -> list[dict]:
    """Build listings whose price is the area multiplied by the market number."""
    return [
        {
            "transacao": f"m{m:02}",
            "url": f"/{m}/{n}",
            "area": 50.0 + n,
            "preco": m * (50.0 + n),
        }
        | {"longitude": 1.0, "latitude": 1.0}
        for m in range(1, markets + 1)
        for n in range(rows)
    ]


def test_one_hot_encodes_categories_exceeding_broadcast_limit(spark, monkeypatch):
    for module in (features, joins):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 1000)
    df = spark.range(5000).selectExpr(
        "id", "'venda' AS transacao", "lpad(id, 4, '0') AS tipo"
    )
    encoded_df = Preprocessor.fit(df, InputColumns(categorical=("tipo",))).assemble(
        df.where("id IN (0, 4999)")
    )
    actual_df = encoded_df.selectExpr(
        "id", "size(features) AS width", "array_position(features, 1D) AS one"
    )
    assert collect_tuples(actual_df) == [(0, 5000, 1), (4999, 5000, 5000)]


def test_outlier_trimming_scales_to_many_groups(spark):
    df = spark.range(72_000).selectExpr(
        "string(id div 6) AS transacao", "if(id % 6 = 0, 1e6, id % 6) AS preco"
    )
    result = trim_until_stable(df, ["preco"])
    assert result.survivors.count() == 60_000
    assert collect_tuples(result.history.groupBy("round_no", "removed").count()) == [
        (1, 1, 12_000),
        (2, 0, 12_000),
    ]
