"""DuckDB SQL equivalents of the jobs in `preparation`."""

from itertools import combinations

from morada.models.features import STRUCTURE
from morada.plans.listings_sql import LATEST_STORED, clean_listings_sql

_URL_HASH = "('0x' || md5('42:' || url)[:8])::BIGINT"
_SPLIT = f"""CASE WHEN {_URL_HASH} % 5 = 0 THEN 'test' ELSE 'train' END AS split,
    CASE WHEN {_URL_HASH} % 5 != 0 THEN {_URL_HASH} // 5 % 5 END AS fold"""

MODELLING_ROWS = f"SELECT *, {_SPLIT} FROM ({clean_listings_sql(LATEST_STORED)})"

PREPARE_TRAINING_SET = f"SELECT listing_id, transacao, url, preco, area, split, fold FROM ({MODELLING_ROWS})"

TRAIN_TEST_SPLIT = f"SELECT listing_id, transacao, url, {_SPLIT} FROM located_listings WHERE url IS NOT NULL"


def _standardized(column: str) -> str:
    value = f"coalesce({column}, 0)::DOUBLE"
    train_window = "FILTER (split = 'train') OVER (PARTITION BY transacao)"
    return f"({value} - avg({value}) {train_window}) / coalesce(nullif(stddev_pop({value}) {train_window}, 0), 1) AS {column}"


STANDARDIZE_FEATURES = f"""
SELECT listing_id, transacao, split, {", ".join(map(_standardized, STRUCTURE.numeric))} FROM ({MODELLING_ROWS})
QUALIFY bool_or(split = 'train') OVER (PARTITION BY transacao)"""

ONE_HOT_ENCODE = f"""
WITH cells AS (
    SELECT listing_id, transacao, split, unnest(['finalidade', 'tipo']) AS column_name,
        unnest([finalidade, tipo]) AS own
    FROM ({MODELLING_ROWS})),
categories AS (
    SELECT *, row_number() OVER (PARTITION BY transacao, column_name ORDER BY category) - 1 AS position
    FROM (SELECT DISTINCT transacao, column_name, own AS category FROM cells WHERE split = 'train' AND own IS NOT NULL))
SELECT listing_id, column_name, position, category, (own IS NOT DISTINCT FROM category)::BIGINT AS value
FROM cells JOIN categories USING (transacao, column_name)"""

ASSEMBLE_FEATURES = f"""
WITH scaled AS ({STANDARDIZE_FEATURES})
SELECT listing_id, transacao, split, unnest(range(13)) AS position,
    unnest({[*STRUCTURE.numeric, *STRUCTURE.flags]}) AS feature,
    unnest([{", ".join(f"{column}::DOUBLE" for column in STRUCTURE.numeric + STRUCTURE.flags)}]) AS value
FROM scaled JOIN (SELECT listing_id, {", ".join(STRUCTURE.flags)} FROM located_listings) USING (listing_id)
UNION ALL SELECT listing_id, transacao, split, 13 + position, 'tipo=' || category, value
FROM scaled JOIN ({ONE_HOT_ENCODE}) USING (listing_id) WHERE column_name = 'tipo'"""

_COLUMN_PAIRS = " UNION ALL ".join(
    f"SELECT transacao, '{a}' AS column_a, '{b}' AS column_b, {a}::DOUBLE AS a, {b}::DOUBLE AS b FROM modelling"
    for a, b in combinations(
        ["preco", *STRUCTURE.numeric, "valor_condominio", "iptu"], 2
    )
)

FEATURE_CORRELATIONS = f"""
WITH modelling AS MATERIALIZED ({MODELLING_ROWS})
SELECT transacao, column_a, column_b, count(*) FILTER (usable) AS n,
    CASE WHEN count(DISTINCT a) FILTER (usable) > 1 AND count(DISTINCT b) FILTER (usable) > 1
        THEN corr(a, b) FILTER (usable) END AS correlation
FROM (SELECT *, isfinite(a) AND isfinite(b) AS usable FROM ({_COLUMN_PAIRS})) GROUP BY 1, 2, 3"""
