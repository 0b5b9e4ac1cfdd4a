"""DuckDB SQL equivalents of the jobs in `maps`."""

from morada.plans.listings_sql import IS_LOCATED_SQL
from morada.plans.location_sql import REPROJECT_LAYERS

REGION_CLASSES = """
SELECT *,
    CASE WHEN regiao_adm IS NOT NULL THEN dense_rank() OVER (ORDER BY regiao_adm NULLS LAST) - 1 END AS color_class
FROM (SELECT feature_id, attributes['nome'] AS nome, attributes['regiao_adm'] AS regiao_adm
      FROM geo_features WHERE layer = 'bairros')"""

LISTING_POINTS = f"""
SELECT listing_id, url, longitude AS x, latitude AS y, 4326 AS srid
FROM located_listings WHERE transacao = 'aluguel' AND {IS_LOCATED_SQL}"""

OVERLAY_LAYERS = f"""
SELECT layer, feature_id AS source_id, draw_order::BIGINT AS draw_order, kind, color, color_class,
    attributes[labelled_by] AS label, CASE layer WHEN 'favelas' THEN attributes['bairro'] END AS bairro,
    CASE layer WHEN 'favelas' THEN attributes['complexo'] END AS complexo, vertices, longitude, latitude
FROM (SELECT feature_id, count(*) AS vertices, first(longitude ORDER BY ring_no, vertex_no) AS longitude,
          first(latitude ORDER BY ring_no, vertex_no) AS latitude
      FROM ({REPROJECT_LAYERS}) GROUP BY 1)
JOIN geo_features USING (feature_id)
JOIN (VALUES ('bairros', 1, 'polygon', NULL, 'regiao_adm'), ('metro', 2, 'point', 'red', 'flg_atm'),
             ('favelas', 3, 'polygon', 'green', 'nome'), ('escolas', 5, 'point', 'orange', 'denominaca'),
             ('hospitais', 6, 'point', 'purple', 'NOME')) styles(layer, draw_order, kind, color, labelled_by)
    USING (layer)
LEFT JOIN ({REGION_CLASSES}) USING (feature_id)
UNION ALL SELECT 'imoveis', listing_id, 4, 'point', 'blue', NULL, url, NULL, NULL, 1, x, y FROM ({LISTING_POINTS})"""

SCAN_LOCATED_LISTINGS = "SELECT listing_id, url, longitude, latitude FROM located_listings WHERE transacao = 'aluguel'"

FILTER_LOCATED = """
SELECT listing_id, latitude, longitude, url AS label FROM located_listings
WHERE NOT isnan(latitude) AND NOT isnan(longitude)"""

MAP_TILE_COUNTS = f"""
SELECT transacao, zoom, floor(2 ^ zoom * (l.longitude + 180) / 360)::BIGINT AS tile_x,
    floor(2 ^ zoom * (1 - ln(tan(radians(l.latitude)) + 1 / cos(radians(l.latitude))) / pi()) / 2)::BIGINT AS tile_y,
    count(*) AS listings, avg(l.longitude) AS longitude, avg(l.latitude) AS latitude
FROM (SELECT *, unnest(range(12, 17)) AS zoom FROM located_listings
      WHERE {IS_LOCATED_SQL} AND longitude < 180 AND latitude BETWEEN -85 AND 85) l
GROUP BY 1, 2, 3, 4"""
