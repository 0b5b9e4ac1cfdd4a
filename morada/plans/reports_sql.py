"""DuckDB SQL equivalents of the jobs in `reports`."""

from morada.plans.location_sql import ACCEPTED_FEATURES, SERVICES, with_areas
from morada.plans.preparation_sql import MODELLING_ROWS
from morada.plans.records_sql import TYPED_RECORDS

PRICE_PER_M2_SUMMARY = f"""
SELECT transacao, finalidade, coalesce(tipo, 'nao_identificado') AS tipo, count(*) AS listings,
    median(preco) AS median_preco, median(area) AS median_area, median(preco / area) AS median_preco_m2
FROM ({TYPED_RECORDS}) WHERE preco > 0 AND area > 0 GROUP BY 1, 2, 3"""

NEIGHBOURHOOD_PRICE_TREND = f"""
WITH asked AS (
    SELECT *, date_trunc('month', timezone('America/Sao_Paulo', scraped_at))::DATE AS month FROM ({TYPED_RECORDS})
    WHERE url IS NOT NULL AND bairro IS NOT NULL AND preco > 0 AND area > 0
    QUALIFY row_number() OVER (PARTITION BY url, month ORDER BY scraped_at DESC, record_id DESC) = 1),
monthly AS (
    SELECT bairro, transacao, month, count(*) AS listings, median(preco / area) AS median_preco_m2
    FROM asked GROUP BY 1, 2, 3)
SELECT m.*, m.median_preco_m2 / earlier.median_preco_m2 - 1 AS change
FROM monthly m LEFT JOIN monthly earlier
    ON m.bairro = earlier.bairro AND m.transacao = earlier.transacao AND m.month = earlier.month + INTERVAL 1 MONTH"""

PRICE_CHANGES = f"""
SELECT record_id, url, scraped_at, row_number() OVER (PARTITION BY url ORDER BY scraped_at, record_id) AS change_no,
    previous_preco, preco, preco / previous_preco - 1 AS change
FROM (SELECT *, lag(preco) OVER (PARTITION BY url ORDER BY scraped_at, record_id) AS previous_preco
      FROM ({TYPED_RECORDS}) WHERE url IS NOT NULL AND preco > 0)
WHERE preco != previous_preco"""

_PRICE_POINTS = f"""
SELECT 'listing ' || transacao AS kind, preco / area AS preco_m2, longitude, latitude FROM ({MODELLING_ROWS})
UNION ALL SELECT layer, NULL, x, y FROM ({SERVICES})"""

NEIGHBOURHOOD_PROFILE = f"""
SELECT *, 12 * rent_m2 / sale_m2 AS gross_yield FROM (
    SELECT feature_id AS bairro_id, attributes['nome'] AS nome, count(*) FILTER (kind = 'metro') AS metro,
        count(*) FILTER (kind = 'escolas') AS escolas, count(*) FILTER (kind = 'hospitais') AS hospitais,
        count(*) FILTER (kind = 'listing aluguel') AS rent_listings,
        count(*) FILTER (kind = 'listing venda') AS sale_listings,
        median(preco_m2) FILTER (kind = 'listing aluguel') AS rent_m2,
        median(preco_m2) FILTER (kind = 'listing venda') AS sale_m2
    FROM ({ACCEPTED_FEATURES}) LEFT JOIN ({with_areas(_PRICE_POINTS)}) p ON p.bairro_id = feature_id
    WHERE layer = 'bairros' GROUP BY 1, 2)"""


def _format_pt_br(value: str, decimals: int) -> str:
    digits = f"printf('%.{decimals}f', abs({value})::DOUBLE)"
    integer_part = rf"regexp_extract({digits}, '\d+')"
    grouped = rf"ltrim(reverse(regexp_replace(reverse({integer_part}), '(\d\d\d)', '\1.', 'g')), '.')"
    fraction = f" || ',' || right({digits}, {decimals})" if decimals else ""
    return f"CASE WHEN isfinite({value}) THEN CASE WHEN {value} < 0 THEN '-' ELSE '' END || {grouped}{fraction} END"


REPORT_MONEY = f"""
SELECT listing_id, 'R$ ' || {_format_pt_br("preco", 2)} AS preco_text,
    'R$ ' || {_format_pt_br("valor_condominio", 2)} AS valor_condominio_text, 'R$ ' || {_format_pt_br("iptu", 2)} AS iptu_text
FROM located_listings"""

REPORT_INTEGERS = f"""
SELECT listing_id, {_format_pt_br("preco", 0)} AS preco_text, {_format_pt_br("area", 0)} AS area_text,
    {_format_pt_br("quartos", 0)} AS quartos_text
FROM located_listings"""

REPORT_PERCENTAGES = f"""
SELECT listing_id, {_format_pt_br("(100 * valor_condominio / rent)", 2)} || '%' AS fee_text,
    {_format_pt_br("(100 * iptu / rent)", 2)} || '%' AS tax_text
FROM (SELECT *, CASE WHEN preco > 0 AND isfinite(preco) THEN preco END AS rent FROM located_listings)
WHERE transacao = 'aluguel'"""

LONG_CELLS = """
SELECT *, 'markdown' AS tooltip_type FROM (
    SELECT listing_id, unnest(['transacao', 'url', 'endereco', 'finalidade', 'tipo']) AS column_name,
        unnest([transacao, url, endereco, finalidade, tipo]) AS value
    FROM located_listings)
WHERE length(value) > 11"""
