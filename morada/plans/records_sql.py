"""DuckDB SQL equivalents of the jobs in `records`, and SQL fragments shared with other queries."""

from morada.operators.normalization import LISTING_COLUMNS, LISTING_FIELDS

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

_MONEY_COLUMNS = ("preco", "valor_condominio", "iptu")
_COUNT_COLUMNS = ("andar", "quartos", "suites", "banheiros")
_FLAG_COLUMNS = (
    "mobiliado",
    "piscina",
    "condominio",
    "elevador",
    "jardim",
    "quadra_esportiva",
    "academia",
)


def _parse_decimal_sql(text: str) -> str:
    trimmed = f"regexp_replace(replace({text}, ',', '.'), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"""


def _count(text: str) -> str:
    return rf"CASE WHEN {text} NOT LIKE '%-%' THEN TRY_CAST(regexp_replace({text}, '\D', '', 'g') AS BIGINT) END"


_NUMERIC_EXPRESSIONS = {
    **{
        name: _parse_decimal_sql(
            f"replace(replace(replace({name}, '/mês', ''), 'R$', ''), '.', '')"
        )
        for name in _MONEY_COLUMNS
    },
    "area": _parse_decimal_sql("replace(area, 'm²', '')"),
    **{name: _count(name) for name in (*_COUNT_COLUMNS, "vagas_de_carro")},
}
_COLUMN_EXPRESSIONS = {
    **_NUMERIC_EXPRESSIONS,
    "vagas_de_carro": f"coalesce({_NUMERIC_EXPRESSIONS['vagas_de_carro']}, 0)",
    **{name: f"coalesce(length({name}) > 0, false)" for name in _FLAG_COLUMNS},
}

_PAYLOAD_ENTRIES = """
SELECT record_id, transacao, scraped_at, entry.key AS spelling, lower(entry.key) AS field, entry.value AS text
FROM (SELECT *, unnest(map_entries(CASE transacao WHEN 'aluguel' THEN content ELSE conteudo END)) AS entry
      FROM detail_records)"""

RECORD_TEXTS = f"""
SELECT r.record_id, r.transacao, r.bairro, r.scraped_at, coalesce(r.url_imovel, r.url) AS url, t.* EXCLUDE (record_id)
FROM detail_records r LEFT JOIN (
    SELECT record_id, {", ".join(
        f"first(text ORDER BY spelling) FILTER (field = '{key}') AS {name}" for name, (key, _) in LISTING_FIELDS.items()
    )}
    FROM ({_PAYLOAD_ENTRIES}) GROUP BY record_id) t USING (record_id)"""

TYPED_RECORDS = f"""
SELECT *, CASE WHEN tipo IN ('apartamento', 'casa', 'condominio') THEN 'residencial'
               WHEN tipo IS NOT NULL THEN 'comercial' ELSE 'nao_identificado' END AS finalidade
FROM (SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _COLUMN_EXPRESSIONS.items())}),
          [word FOR word IN
              ['apartamento', 'casa', 'condominio', 'loja', 'conjunto', 'sala', 'galpao', 'laje', 'terreno']
              IF contains(url, word)][1] AS tipo
      FROM ({RECORD_TEXTS}))"""

CONFORM_SCHEMA = (
    f"SELECT * EXCLUDE (transacao, bairro, scraped_at) FROM ({RECORD_TEXTS})"
)
NORMALIZE_LISTINGS = f"SELECT record_id, transacao, scraped_at, {', '.join(LISTING_COLUMNS)} FROM ({TYPED_RECORDS})"
CLASSIFY_PROPERTY_TYPE = (
    f"SELECT record_id, url, finalidade, tipo FROM ({TYPED_RECORDS})"
)
CLEAN_MONEY_COLUMNS = (
    f"SELECT record_id, {', '.join(_MONEY_COLUMNS)} FROM ({TYPED_RECORDS})"
)
CLEAN_COUNT_COLUMNS = (
    f"SELECT record_id, {', '.join(_COUNT_COLUMNS)} FROM ({TYPED_RECORDS})"
)
CLEAN_COUNT_OR_ZERO = f"SELECT record_id, vagas_de_carro FROM ({TYPED_RECORDS})"
AMENITY_FLAGS = f"SELECT record_id, {', '.join(_FLAG_COLUMNS)} FROM ({TYPED_RECORDS})"

CLEAN_AREA_COLUMNS = f"""
SELECT record_id, raw, {_parse_decimal_sql("replace(raw, 'm²', '')")} AS area,
    {_parse_decimal_sql("replace(replace(raw, '.', ''), 'm²', '')")} AS area_thousands
FROM (SELECT record_id, area AS raw FROM ({RECORD_TEXTS}))"""

FLATTEN_RECORDS = """
WITH entries AS (
    SELECT record_id, 'content.' AS prefix, unnest(map_entries(content)) AS entry FROM detail_records
    UNION ALL SELECT record_id, 'conteudo.', unnest(map_entries(conteudo)) FROM detail_records)
SELECT record_id, prefix || lower(entry.key) AS column_name, first(entry.value ORDER BY entry.key) AS value
FROM entries GROUP BY 1, 2
UNION ALL SELECT record_id, 'url_imovel', url_imovel FROM detail_records WHERE url_imovel IS NOT NULL
UNION ALL SELECT record_id, 'url', url FROM detail_records WHERE url IS NOT NULL"""

RECORD_KEY_CATALOG = f"""
SELECT transacao, field, count(DISTINCT record_id) AS records, count(DISTINCT record_id) FILTER (text != '') AS filled,
    count(DISTINCT record_id) / any_value(market_size) AS share, count(DISTINCT spelling) AS spellings,
    min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM ({_PAYLOAD_ENTRIES})
JOIN (SELECT transacao, count(*) AS market_size FROM detail_records GROUP BY 1) USING (transacao)
GROUP BY 1, 2"""

FIELD_PARSE_AUDIT = f"""
WITH texts AS ({RECORD_TEXTS}),
cells AS ({" UNION ALL ".join(
    f"SELECT transacao, '{name}' AS column_name, {name} AS text, ({expr}) IS NOT NULL AS parses FROM texts"
    for name, expr in _NUMERIC_EXPRESSIONS.items()
)}),
commonest AS (
    SELECT transacao, column_name, text AS top_rejected, count(*) AS times FROM cells
    WHERE text IS NOT NULL AND NOT parses GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY transacao, column_name ORDER BY count(*) DESC, text) = 1)
SELECT transacao, column_name, count(*) - count(text) AS absent, count(*) FILTER (parses) AS parsed,
    count(text) FILTER (NOT parses) AS rejected, max(top_rejected) AS top_rejected,
    coalesce(max(times), 0) AS top_rejected_count
FROM cells LEFT JOIN commonest USING (transacao, column_name) GROUP BY 1, 2"""
