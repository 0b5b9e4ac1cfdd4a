"""DuckDB statements of the jobs in `location`.

They compare every place with every feature, so they are only for small tables. The projection is
the series of Snyder, "Map Projections: A Working Manual" (1987), which the jobs do not use; within
the UTM zone the two agree to a millimetre.
"""

from morada.plans.listings_sql import IS_LOCATED_SQL

ACCEPTED_FEATURES = """
SELECT * FROM (
    SELECT feature_id, layer, srid, attributes,
        CASE WHEN layer IN ('bairros', 'favelas') THEN rings ELSE [[point]] END AS shape
    FROM geo_features WHERE layer IN ('bairros', 'favelas', 'metro', 'escolas', 'hospitais') AND srid IN (31983, 4326))
WHERE list_bool_and([ring IS NOT NULL FOR ring IN shape])
    AND list_bool_and([coalesce(isfinite(v.x) AND isfinite(v.y), false) FOR v IN flatten(shape)])"""

REPROJECT_LAYERS = f"""
WITH ring_rows AS (SELECT *, unnest(shape) AS ring, unnest(range(len(shape))) AS ring_no FROM ({ACCEPTED_FEATURES})),
stored AS (
    SELECT feature_id, layer, srid, ring_no, unnest(range(len(ring))) AS vertex_no, unnest(ring) AS v,
        (2 - 1 / 298.257222101::DOUBLE) / 298.257222101 AS e2, 1 / (2 * 298.257222101::DOUBLE - 1) AS e1
    FROM ring_rows),
arc AS (
    SELECT *, e2 / (1 - e2) AS ep2,
        (v.y - 1e7) / 0.9996 / (6378137 * (1 - e2 / 4 - 3 * e2 ^ 2 / 64 - 5 * e2 ^ 3 / 256)) AS mu
    FROM stored),
footpoint AS (
    SELECT *, mu + (3 * e1 / 2 - 27 * e1 ^ 3 / 32) * sin(2 * mu) + (21 * e1 ^ 2 / 16 - 55 * e1 ^ 4 / 32) * sin(4 * mu)
        + 151 * e1 ^ 3 / 96 * sin(6 * mu) + 1097 * e1 ^ 4 / 512 * sin(8 * mu) AS phi
    FROM arc),
terms AS (
    SELECT *, ep2 * cos(phi) ^ 2 AS c, tan(phi) ^ 2 AS t, 1 - e2 * sin(phi) ^ 2 AS w,
        (v.x - 500000) * sqrt(1 - e2 * sin(phi) ^ 2) / (6378137 * 0.9996) AS d
    FROM footpoint)
SELECT feature_id, layer, ring_no, vertex_no,
    CASE srid WHEN 4326 THEN v.x ELSE -45 + degrees((d - (1 + 2 * t + c) * d ^ 3 / 6
        + (5 - 2 * c + 28 * t - 3 * c * c + 8 * ep2 + 24 * t * t) * d ^ 5 / 120) / cos(phi)) END AS longitude,
    CASE srid WHEN 4326 THEN v.y ELSE degrees(phi - tan(phi) * w / (1 - e2) * (d * d / 2
        - (5 + 3 * t + 10 * c - 4 * c * c - 9 * ep2) * d ^ 4 / 24
        + (61 + 90 * t + 298 * c + 45 * t * t - 252 * ep2 - 3 * c * c) * d ^ 6 / 720)) END AS latitude
FROM terms"""

SERVICES = f"""
SELECT feature_id, layer, longitude AS x, latitude AS y FROM ({REPROJECT_LAYERS})
WHERE layer NOT IN ('bairros', 'favelas')"""

_LISTINGS = f"SELECT listing_id, longitude, latitude FROM located_listings WHERE {IS_LOCATED_SQL}"

_EDGES = f"""
SELECT feature_id, layer, longitude AS x1, latitude AS y1,
    coalesce(lead(longitude) OVER ring, first(longitude) OVER ring) AS x2,
    coalesce(lead(latitude) OVER ring, first(latitude) OVER ring) AS y2
FROM ({REPROJECT_LAYERS}) WINDOW ring AS (PARTITION BY feature_id, ring_no ORDER BY vertex_no)
QUALIFY count(*) OVER (PARTITION BY feature_id, ring_no) >= 3"""

_SERVICE_DISTANCES = f"""
SELECT listing_id, layer, feature_id, 2 * 6371008.8 * asin(least(1, sqrt(sin(radians(y - latitude) / 2) ^ 2
    + cos(radians(y)) * cos(radians(latitude)) * sin(radians(x - longitude) / 2) ^ 2))) AS distance_m
FROM ({_LISTINGS}), ({SERVICES})"""


def with_areas(points: str) -> str:
    """Points with the lowest `bairro_id` and `favela_id` that contain them."""
    return f"""
    SELECT * FROM ({points}) LEFT JOIN (
        SELECT longitude, latitude, min(feature_id) FILTER (layer = 'bairros') AS bairro_id,
            min(feature_id) FILTER (layer = 'favelas') AS favela_id
        FROM (SELECT longitude, latitude, layer, feature_id
              FROM (SELECT DISTINCT longitude, latitude FROM ({points})) JOIN ({_EDGES})
                  ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
                  AND longitude > x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
              GROUP BY 1, 2, 3, 4 HAVING count(*) % 2 = 1)
        GROUP BY 1, 2) USING (longitude, latitude)"""


POINTS_IN_POLYGONS = f"""
SELECT listing_id, bairro_id, b.attributes['nome'] AS bairro, b.attributes['regiao_adm'] AS regiao_adm,
    favela_id, f.attributes['nome'] AS favela, favela_id IS NOT NULL AS in_favela
FROM ({with_areas(_LISTINGS)})
LEFT JOIN geo_features b ON b.feature_id = bairro_id LEFT JOIN geo_features f ON f.feature_id = favela_id"""

NEAREST_SERVICE = f"""
SELECT listing_id, layer, arg_min(feature_id, (distance_m, feature_id)) AS feature_id, min(distance_m) AS distance_m
FROM ({_SERVICE_DISTANCES}) GROUP BY 1, 2"""

SERVICES_WITHIN_RADIUS = f"""
SELECT listing_id, count(*) FILTER (layer = 'metro') AS metro, count(*) FILTER (layer = 'escolas') AS escolas,
    count(*) FILTER (layer = 'hospitais') AS hospitais
FROM ({_LISTINGS}) LEFT JOIN (FROM ({_SERVICE_DISTANCES}) WHERE distance_m <= 1000) USING (listing_id) GROUP BY 1"""

ENRICH_LISTINGS = f"""
SELECT listing_id, bairro_id, in_favela, metro_m, escolas_m, hospitais_m,
    metro AS metro_1km, escolas AS escolas_1km, hospitais AS hospitais_1km
FROM (SELECT listing_id FROM located_listings)
LEFT JOIN ({POINTS_IN_POLYGONS}) USING (listing_id)
LEFT JOIN ({SERVICES_WITHIN_RADIUS}) USING (listing_id)
LEFT JOIN (
    SELECT listing_id, min(distance_m) FILTER (layer = 'metro') AS metro_m,
        min(distance_m) FILTER (layer = 'escolas') AS escolas_m,
        min(distance_m) FILTER (layer = 'hospitais') AS hospitais_m
    FROM ({_SERVICE_DISTANCES}) GROUP BY 1) USING (listing_id)"""

FAVELA_DISTANCE = f"""
WITH seen_from_listing AS (
    SELECT listing_id,
        cos(radians(y1)) * sin(radians(x1 - longitude)) AS east1,
        cos(radians(y2)) * sin(radians(x2 - longitude)) AS east2,
        cos(radians(latitude)) * sin(radians(y1))
            - sin(radians(latitude)) * cos(radians(y1)) * cos(radians(x1 - longitude)) AS north1,
        cos(radians(latitude)) * sin(radians(y2))
            - sin(radians(latitude)) * cos(radians(y2)) * cos(radians(x2 - longitude)) AS north2
    FROM ({_LISTINGS}) JOIN (FROM ({_EDGES}) WHERE layer = 'favelas')
        ON latitude BETWEEN least(y1, y2) - 0.01 AND greatest(y1, y2) + 0.01 AND cos(radians(x1 - longitude)) > 0),
closest AS (
    SELECT listing_id, 6371008.8 * asin(least(1, min(sqrt(
        (east1 + along * (east2 - east1)) ^ 2 + (north1 + along * (north2 - north1)) ^ 2)))) AS metres
    FROM (SELECT *, greatest(0, least(1, -(east1 * (east2 - east1) + north1 * (north2 - north1))
              / nullif((east2 - east1) ^ 2 + (north2 - north1) ^ 2, 0))) AS along FROM seen_from_listing)
    GROUP BY 1)
SELECT listing_id, in_favela, CASE WHEN in_favela THEN 0 ELSE least(metres, 1000) END AS distance_m
FROM ({POINTS_IN_POLYGONS}) LEFT JOIN closest USING (listing_id)"""
