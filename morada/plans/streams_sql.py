"""DuckDB queries for the expected output of the jobs in `streams` once all available data is processed."""

from morada.functions.dates import MONTH_NAMES
from morada.plans.listings_sql import LATEST_SCRAPED, geocode_sql
from morada.plans.records_sql import WHITE_SPACE

STREAM_CRAWL_HEALTH = """
SELECT transacao, timezone('America/Sao_Paulo', fetched_at)::DATE AS day, count(*) AS fetches, count(erro) AS failed,
    count(*) FILTER (erro IS NULL AND coalesce(length(content), 0) = 0) AS empty_pages,
    count(erro) / count(*) AS failure_rate, max(fetched_at) AS last_fetch_at
FROM (SELECT DISTINCT * FROM detail_pages) GROUP BY 1, 2"""

STREAM_LATEST_LISTINGS = f"""
SELECT * FROM ({geocode_sql(LATEST_SCRAPED)})
JOIN (SELECT coalesce(url_imovel, url) AS url, count(*) AS scrapes FROM detail_records GROUP BY 1) USING (url)"""

_PARSED_REFRESH_LOG = rf"""
SELECT fonte, CASE WHEN regexp_full_match(line, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{{1,6}}(Z|[+-]\d\d:?\d\d)')
    THEN try_strptime(replace(line, 'Z', '+00:00'), '%Y-%m-%d %H:%M:%S.%f%z') END AS instant
FROM (SELECT fonte, regexp_replace(linha, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS line FROM refresh_log)"""

STREAM_REFRESH_HISTORY = f"""
SELECT fonte, instant AS refreshed_at, count(*) AS lines,
    (epoch_us(instant) - lag(epoch_us(instant)) OVER (PARTITION BY fonte ORDER BY instant)) / 1e6 AS gap_seconds
FROM ({_PARSED_REFRESH_LOG}) WHERE instant IS NOT NULL GROUP BY 1, 2"""

DATA_FRESHNESS = f"""
WITH newest AS (SELECT fonte, max(instant) AS updated_at FROM ({_PARSED_REFRESH_LOG}) GROUP BY 1)
SELECT fonte, updated_at, coalesce(
    strftime(clock, 'Última atualização: %d de ') || {MONTH_NAMES}[month(clock)] || strftime(clock, ' de %Y, %H:%M:%S'),
    'Não atualizado ainda') AS banner
FROM (SELECT *, timezone('America/Sao_Paulo', updated_at) AS clock FROM newest)"""
