"""DuckDB reference queries for the jobs in `crawl` that do not parse HTML."""

_STORED_ERRORS = """
SELECT * FROM detail_pages WHERE erro IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url_imovel ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

WRITE_CRAWL_RESULTS = f"""
SELECT DISTINCT fetch_id, url_imovel, 'result' AS outcome, sha256(content) AS content_sha256, erro
FROM detail_pages WHERE erro IS NULL
UNION ALL SELECT fetch_id, url_imovel, 'error', NULL, erro FROM ({_STORED_ERRORS})"""

SCAN_CRAWL_RESULTS = f"""
SELECT url_imovel, pages, erro
FROM (SELECT url_imovel, count(DISTINCT fetch_id) FILTER (erro IS NULL) AS pages FROM detail_pages GROUP BY 1)
LEFT JOIN ({_STORED_ERRORS}) USING (url_imovel)"""

STAMP_EXTRACTION_DATE = """
SELECT fetch_id, fetched_at, timezone('America/Sao_Paulo', fetched_at)::DATE AS data_completa FROM result_pages"""
