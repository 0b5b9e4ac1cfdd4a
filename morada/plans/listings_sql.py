"""DuckDB reference queries for the jobs in `listings`, and SQL fragments shared with other queries."""

from morada.plans.records_sql import NORMALIZE_LISTINGS, RECORD_TEXTS, WHITE_SPACE

# Check isfinite explicitly: DuckDB skips range predicates that Parquet statistics appear to satisfy,
# but those statistics exclude NaN.
IS_LOCATED_SQL = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND isfinite(longitude + latitude)"
IS_PRICED_SQL = "preco > 0 AND area > 0 AND isfinite(preco) AND isfinite(area)"


def latest_by_url_sql(query: str, id_column: str) -> str:
    """Build a query that selects the latest row for each URL."""
    return f"""SELECT * FROM ({query}) WHERE url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, {id_column} DESC) = 1"""


def fenced(query: str) -> str:
    """Build a query that adds each market's IQR fences and a `kept` flag for rows within them."""
    return f"""
    SELECT *, preco BETWEEN preco_low AND preco_high AND area BETWEEN area_low AND area_high AS kept
    FROM (SELECT * EXCLUDE (p, a),
              p[1] - 1.5 * (p[2] - p[1]) AS preco_low, p[2] + 1.5 * (p[2] - p[1]) AS preco_high,
              a[1] - 1.5 * (a[2] - a[1]) AS area_low, a[2] + 1.5 * (a[2] - a[1]) AS area_high
          FROM (SELECT *, quantile_cont(preco, [0.25, 0.75]) OVER (PARTITION BY transacao) AS p,
                    quantile_cont(area, [0.25, 0.75]) OVER (PARTITION BY transacao) AS a
                FROM ({query})))"""


def clean_listings_sql(deduplicated_query: str) -> str:
    """Build a query that selects rows with valid coordinates, price and area, excluding IQR outliers."""
    return f"""SELECT * EXCLUDE (preco_low, preco_high, area_low, area_high, kept)
        FROM ({fenced(f"SELECT * FROM ({deduplicated_query}) WHERE {IS_LOCATED_SQL} AND {IS_PRICED_SQL}")}) WHERE kept"""


_ADDRESS_KEY = f"nullif(trim(regexp_replace(lower(strip_accents(endereco)), '{WHITE_SPACE}+', ' ', 'g'), ' '), '')"


def geocode_sql(query: str) -> str:
    """Build a query that left joins gazetteer coordinates on the normalized address."""
    return f"""
    SELECT r.*, longitude, latitude FROM ({query}) r LEFT JOIN (
        SELECT {_ADDRESS_KEY} AS known, longitude, latitude FROM gazetteer WHERE {IS_LOCATED_SQL}
        QUALIFY row_number() OVER (PARTITION BY known ORDER BY updated_at DESC, longitude, latitude) = 1
    ) ON known = {_ADDRESS_KEY}"""


LATEST_STORED = latest_by_url_sql("FROM located_listings", "listing_id")
LATEST_SCRAPED = latest_by_url_sql(NORMALIZE_LISTINGS, "record_id")

BUILD_LOCATED_LISTINGS = clean_listings_sql(geocode_sql(LATEST_SCRAPED))

CLEANING_FUNNEL = f"""
WITH unique_listings AS ({geocode_sql(LATEST_SCRAPED)}), clean AS ({clean_listings_sql("FROM unique_listings")})
SELECT *, clean_rows / raw_rows AS kept_share FROM (
    SELECT transacao, count(*) AS raw_rows,
        count(*) FILTER (record_id IN (SELECT record_id FROM unique_listings)) AS unique_rows,
        count(*) FILTER (record_id IN (SELECT record_id FROM unique_listings WHERE {IS_LOCATED_SQL})) AS geocoded_rows,
        count(*) FILTER (record_id IN (SELECT record_id FROM unique_listings WHERE {IS_LOCATED_SQL} AND {IS_PRICED_SQL}))
            AS complete_rows,
        count(*) FILTER (record_id IN (SELECT record_id FROM clean)) AS clean_rows
    FROM detail_records GROUP BY 1)"""

UPSERT_LISTINGS = f"""
WITH old AS (SELECT * EXCLUDE (listing_id) FROM ({LATEST_STORED})),
scraped AS (SELECT * EXCLUDE (record_id) FROM ({LATEST_SCRAPED})),
updated AS (
    SELECT 'updated' AS action, s.*, CASE WHEN s.endereco = o.endereco THEN longitude END AS longitude,
        CASE WHEN s.endereco = o.endereco THEN latitude END AS latitude
    FROM scraped s JOIN old o ON s.url = o.url AND s.scraped_at > o.scraped_at)
SELECT * FROM updated
UNION ALL SELECT 'inserted', *, NULL, NULL FROM scraped WHERE url NOT IN (SELECT url FROM old)
UNION ALL SELECT 'kept', * FROM old WHERE url NOT IN (SELECT url FROM updated)"""

DEDUPLICATE_LISTINGS = f"""
SELECT * FROM ({LATEST_STORED})
JOIN (SELECT url, count(*) AS versions, min(scraped_at) AS first_scraped_at FROM located_listings GROUP BY 1)
USING (url)"""

REPEATED_ADVERTS = f"""
WITH RECURSIVE adverts AS (
    SELECT listing_id, scraped_at, preco, dense_rank() OVER (
        ORDER BY transacao, {_ADDRESS_KEY}, area, tipo, quartos, banheiros, vagas_de_carro) AS property
    FROM ({LATEST_STORED}) WHERE {IS_PRICED_SQL} AND {_ADDRESS_KEY} IS NOT NULL),
links AS (
    SELECT a.listing_id AS origin, b.listing_id AS other FROM adverts a JOIN adverts b USING (property)
    WHERE 20 * greatest(a.preco, b.preco) <= 21 * least(a.preco, b.preco)),
chains AS (FROM links UNION SELECT c.origin, l.other FROM chains c JOIN links l ON c.other = l.origin),
membership AS (SELECT origin AS listing_id, min(other) AS group_id, count(*) AS group_size FROM chains GROUP BY 1)
SELECT listing_id, group_id, group_size,
    row_number() OVER (PARTITION BY group_id ORDER BY scraped_at DESC, listing_id DESC) = 1 AS keep
FROM membership JOIN adverts USING (listing_id) WHERE group_size > 1"""

DROP_INCOMPLETE = """
SELECT * FROM located_listings
WHERE url IS NOT NULL AND endereco IS NOT NULL AND NOT isnan(preco) AND NOT isnan(area)"""

REMOVE_OUTLIERS = f"""
SELECT listing_id, transacao, preco_low, preco_high, area_low, area_high,
    preco < preco_low OR preco > preco_high AS preco_outlier, area < area_low OR area > area_high AS area_outlier, kept
FROM ({fenced(f"SELECT * FROM located_listings WHERE {IS_PRICED_SQL}")})"""

_NEXT_ROUND = """
SELECT transacao, round_no + 1 AS round_no, preco, area FROM trimming
QUALIFY kept AND NOT bool_and(kept) OVER (PARTITION BY transacao)"""

TRIM_OUTLIERS_UNTIL_STABLE = f"""
WITH RECURSIVE trimming AS (
    {fenced(f"SELECT transacao, 1::BIGINT AS round_no, preco, area FROM located_listings WHERE {IS_PRICED_SQL}")}
    UNION ALL {fenced(_NEXT_ROUND)})
SELECT transacao, round_no, count(*) AS rows_in, count(*) FILTER (NOT kept) AS removed,
    preco_low, preco_high, area_low, area_high
FROM trimming GROUP BY ALL"""

GEOCODE_ADDRESSES = f"""
SELECT record_id, endereco, longitude IS NOT NULL AS matched, longitude, latitude FROM ({geocode_sql(RECORD_TEXTS)})"""

GEOCODE_BACKLOG = f"""
SELECT *, EXISTS (FROM gazetteer WHERE {_ADDRESS_KEY} = address_key) AS asked_before FROM (
    SELECT {_ADDRESS_KEY} AS address_key, count(*) AS records, min(endereco) AS example, max(scraped_at) AS last_seen
    FROM ({geocode_sql(RECORD_TEXTS)}) WHERE longitude IS NULL GROUP BY 1)
WHERE address_key IS NOT NULL"""
