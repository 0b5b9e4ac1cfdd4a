"""Tests for feature vector assembly, which runs for every row of a study and again for each model that scores it."""

from morada.models.features import InputColumns, Preprocessor
from tests.support import make_df, physical_plan, collect_tuples


def test_one_hot_encoding_avoids_interpreted_lambdas(spark):
    rows = [
        ("a", 1.0, "casa"),
        ("b", 3.0, "loja"),
        ("c", 1.0, "sala"),
        ("d", 3.0, None),
        ("e", 4.0, "laje"),
    ]
    listings = make_df(spark, "url string, area double, tipo string", rows).selectExpr(
        "*", "'venda' AS transacao"
    )
    preprocessor = Preprocessor.fit(
        listings.where("url != 'e'"),
        InputColumns(numeric=("area",), categorical=("tipo",)),
    )
    vectors = preprocessor.assemble(listings).select("url", "narrow")
    expected = [[-1, 1, 0, 0], [1, 0, 1, 0], [-1, 0, 0, 1], [1, 0, 0, 0], [2, 0, 0, 0]]
    assert [vector for _, vector in collect_tuples(vectors)] == expected
    assert "lambdafunction" not in physical_plan(vectors)
