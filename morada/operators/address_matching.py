"""Fuzzy geocoding for addresses that are missing from the gazetteer.

Each address gets the most precise match level that the gazetteer supports:

- `address`: the same house, written differently;
- `number`: interpolated between, or taken from, the nearest known house numbers on its street;
- `street`: the centroid of its street, if it has no house number;
- `neighbourhood`, then `town`: the median location of the known addresses in that area.

Town, neighbourhood and street may each be misspelt, and the neighbourhood may be wrong or missing. Names
are matched with equi-joins on their spelling variants, which avoids pairwise address comparison.
"""

from pyspark.sql import DataFrame

from morada.functions.addresses import parse_address_parts, tokenize_address
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
)
from morada.operators.joins import attach
from morada.operators.latest import keep_latest
from morada.operators.partitioning import repartition_by_keys
from morada.session import run_concurrently, materialize

# Base confidence per match level. A misspelt street or a distant house number lowers it.
CONFIDENCE_BY_MATCH_LEVEL = {
    "address": 1.0,
    "number": 0.9,
    "street": 0.6,
    "neighbourhood": 0.4,
    "town": 0.15,
}
HALF_CONFIDENCE_NUMBER_GAP = 100
TOWN_WIDE_DISCOUNT = 0.9
MIN_SIMILARITY = 0.75
# A known house number within this gap takes precedence over the neighbourhood given in the address.
ADJACENT_NUMBER_GAP = 10

_TOWN_KEYS = ["edition", "town"]
_NEIGHBOURHOOD_KEYS = [*_TOWN_KEYS, "neighbourhood"]
_STREET_KEYS = [*_NEIGHBOURHOOD_KEYS, "street"]
_TOWN_WIDE_SCOPE = "''"
_SEARCH_SCOPES = f"explode(array_compact(array(neighbourhood, {_TOWN_WIDE_SCOPE})))"
# Use the median because a single geocoder result on the wrong continent would skew the mean.
_MEDIAN_POINT = "struct(percentile_approx(longitude, 0.5) AS x, percentile_approx(latitude, 0.5) AS y)"


def fuzzy_geocode(
    df: DataFrame,
    lookup_df: DataFrame,
    edition: str = "0L",
    editions: str = "array(0L)",
) -> DataFrame:
    """Geocode each `address_key` in `df` against `lookup_df`, the output of `build_address_lookup`.

    Adds `match_level`, `matched_place`, `longitude`, `latitude` and a `confidence` from 0 to 1. An
    address with no known town gets the match level `none` and null coordinates.

    A single plan can query several gazetteer editions. `edition` is a SQL expression for the edition to use
    for an input address, and `editions` is one for all editions that contain a lookup address.
    """
    parse_tasks = [
        lambda: _parse_addresses(with_columns(df, edition=edition)),
        lambda: _parse_known_addresses(lookup_df, editions),
    ]
    queries_df, entries_df = run_concurrently(df.sparkSession, parse_tasks)
    known_df = _explode_editions(entries_df)
    queries_df = _correct_spelling(
        _correct_spelling(
            _infer_missing_town(queries_df, known_df), known_df, _TOWN_KEYS
        ),
        known_df,
        _NEIGHBOURHOOD_KEYS,
    )
    matched_df = queries_df.join(
        _geocode_by_street(queries_df, entries_df.where("street IS NOT NULL")),
        "address_key",
        "left",
    )
    for level, area_keys in (
        ("neighbourhood", _NEIGHBOURHOOD_KEYS),
        ("town", _TOWN_KEYS),
    ):
        match_expr = _match_struct(
            literal(level),
            area_keys,
            "middle.x",
            "middle.y",
            literal(CONFIDENCE_BY_MATCH_LEVEL[level]),
        )
        medians_df = (
            known_df.groupBy(*area_keys)
            .agg(*to_named_columns(middle=_MEDIAN_POINT))
            .selectExpr(*area_keys, f"{match_expr} AS in_{level}")
        )
        matched_df = attach(
            matched_df, materialize(medians_df), area_keys, ["address_key"], "left"
        )
    no_match_expr = _match_struct("'none'", [], "double(NULL)", "double(NULL)", "0D")
    best_match_df = with_columns(
        matched_df,
        best=f"coalesce(on_street, in_neighbourhood, in_town, {no_match_expr})",
    )
    return best_match_df.select(*df.columns, "best.*")


def _parse_addresses(addresses_df: DataFrame) -> DataFrame:
    return materialize(
        with_columns(
            with_columns(addresses_df, pieces=tokenize_address("address_key")),
            **parse_address_parts("pieces"),
        )
    )


def _parse_known_addresses(lookup_df: DataFrame, editions: str) -> DataFrame:
    """Parse the lookup addresses, keeping only those that include a town.

    If an address has two names, the first is a street when it has a house number and a neighbourhood otherwise.
    """
    parsed_df = with_columns(
        _parse_addresses(lookup_df),
        it="if(readings[1].street IS NULL, readings[0], readings[1])",
    )
    return parsed_df.where("size(pieces) > 1 AND town != pieces[0]").selectExpr(
        f"{editions} AS editions",
        "town",
        "if(neighbourhood = pieces[0] AND it.number IS NOT NULL, NULL, neighbourhood) AS neighbourhood",
        "if(neighbourhood = pieces[0] AND it.number IS NULL, NULL, it.street) AS street",
        "it.number",
        "longitude",
        "latitude",
    )


def _explode_editions(df: DataFrame) -> DataFrame:
    return with_columns(df, edition="explode(editions)").drop("editions")


def _infer_missing_town(queries_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Fill in the town of a street-only address when exactly one town has that street."""
    street_towns_df = (
        known_df.groupBy("edition", "street")
        .agg(*to_named_columns(home="min(town)", other="max(town)"))
        .where("home = other")
    )
    street_towns_df = materialize(
        street_towns_df.selectExpr("edition", "street AS alone", "home")
    )
    keyed_df = with_columns(
        queries_df,
        alone="if(town = get(pieces, 0), coalesce(readings[1].street, town), NULL)",
    )
    return with_columns(
        attach(
            keyed_df, street_towns_df, ["edition", "alone"], ["address_key"], "left"
        ),
        town="coalesce(home, town)",
    )


def _correct_spelling(
    queries_df: DataFrame, known_df: DataFrame, area_keys: list[str]
) -> DataFrame:
    """Replace the last column of `area_keys` with the most similar known name in its parent area, or null."""
    corrections_df = keep_latest(
        _find_similar_names(queries_df, known_df, area_keys),
        area_keys,
        ["likeness", "count", "known"],
    ).select(*area_keys, "known")
    matched_df = attach(
        queries_df, materialize(corrections_df), area_keys, ["address_key"], "left"
    )
    return materialize(
        matched_df.drop(area_keys[-1]).withColumnRenamed("known", area_keys[-1])
    )


def _find_similar_names(
    queries_df: DataFrame, known_df: DataFrame, area_keys: list[str]
) -> DataFrame:
    """Match the last column of `area_keys` to similar `known` names in its parent area, scored by `likeness`.

    Candidates are found by symmetric deletion: the variants of a name are the name itself and every
    single-character deletion, so two names one edit apart share a variant. Variants are also generated without
    the first word, to tolerate a typo in that word as well. A transposition counts as one edit.

    A name has dozens of variants, so they are generated once for all editions and carry only a hash of the name.
    """
    _, *parent_keys, name_col = area_keys
    name_forms = f"array({name_col}, substr({name_col}, instr({name_col}, ' ') + 1))"
    deletion_hashes = "transform(sequence(0, length(form)), i -> xxhash64(concat(left(form, i), substr(form, i + 2))))"
    variants_expr = f"explode(array_distinct(flatten(transform({name_forms}, form -> {deletion_hashes}))))"
    name_hash = f"xxhash64({comma_separated([*parent_keys, name_col])})"
    query_names_df = materialize(
        with_columns(
            queries_df.select(*area_keys).dropna().distinct(), asked_hash=name_hash
        )
    )
    known_names_df = materialize(
        with_columns(
            known_df.dropna(subset=area_keys).groupBy(*area_keys).count(),
            known_hash=name_hash,
        )
    )

    def explode_variants(names_df: DataFrame, hash_col: str) -> DataFrame:
        variants_df = with_columns(
            names_df.select(*parent_keys, name_col, hash_col).distinct(),
            variant=variants_expr,
        )
        return variants_df.selectExpr(
            f"xxhash64({comma_separated([*parent_keys, 'variant'])}) AS variant",
            hash_col,
        )

    hash_pairs_df = (
        explode_variants(query_names_df, "asked_hash")
        .join(explode_variants(known_names_df, "known_hash"), "variant")
        .drop("variant")
        .distinct()
    )
    candidates_df = query_names_df.join(hash_pairs_df, "asked_hash").join(
        known_names_df.withColumnRenamed(name_col, "known"),
        [*area_keys[:-1], "known_hash"],
    )
    is_transposed = f"{name_col} != known AND sort_array(split({name_col}, '')) = sort_array(split(known, ''))"
    similarity_expr = f"1 - (levenshtein({name_col}, known) - int({is_transposed})) / greatest(length({name_col}), length(known))"
    return with_columns(
        candidates_df.select(*area_keys, "known", "count"), likeness=similarity_expr
    ).where(f"likeness >= {MIN_SIMILARITY}")


def _geocode_by_street(queries_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the best match as `on_street` for each query whose street, or a similar one, is known in its town.

    Each candidate street is searched in two scopes: within the query's neighbourhood and town-wide.
    """
    town_street_keys = [*_TOWN_KEYS, "street"]
    parsed_df = queries_df.selectExpr(
        "address_key", *_NEIGHBOURHOOD_KEYS, "inline(readings)"
    ).dropna(subset=town_street_keys)
    similar_streets_df = materialize(
        _find_similar_names(parsed_df, _explode_editions(entries_df), town_street_keys)
    )
    candidates_df = materialize(
        with_columns(
            attach(parsed_df, similar_streets_df, town_street_keys, ["address_key"]),
            street="known",
        ).drop("known")
    )
    candidates_df = with_columns(candidates_df, neighbourhood=_SEARCH_SCOPES)
    adjacent_df = _find_adjacent_houses(
        candidates_df, with_columns(entries_df, neighbourhood=_SEARCH_SCOPES)
    )
    join_keys = [*_STREET_KEYS, "slot"]
    candidates_df, adjacent_df = (
        with_columns(df, slot="coalesce(number, -1)")
        for df in (candidates_df, adjacent_df)
    )
    matches_df = with_columns(
        attach(
            candidates_df,
            materialize(adjacent_df.drop("number")),
            join_keys,
            ["address_key"],
        ),
        gap="least(number - below.number, above.number - number)",
        share="try_divide(number - below.number, above.number - below.number)",
    )
    x, y = (
        f"coalesce(below.{axis} + share * (above.{axis} - below.{axis}), below.{axis}, above.{axis}, middle_{axis})"
        for axis in "xy"
    )
    address_confidence, number_confidence, street_confidence = (
        literal(CONFIDENCE_BY_MATCH_LEVEL[level])
        for level in ("address", "number", "street")
    )
    gap_confidence = f"{street_confidence} + ({number_confidence} - {street_confidence}) / (1 + gap / {HALF_CONFIDENCE_NUMBER_GAP})"
    level = (
        "CASE WHEN gap = 0 THEN 'address' WHEN gap > 0 THEN 'number' ELSE 'street' END"
    )
    is_local = f"neighbourhood != {_TOWN_WIDE_SCOPE}"
    confidence = f"""likeness * if({is_local}, 1D, {literal(TOWN_WIDE_DISCOUNT)})
        * CASE WHEN gap = 0 THEN {address_confidence} WHEN gap > 0 THEN {gap_confidence} ELSE {street_confidence} END"""
    is_adjacent = f"(gap <= {ADJACENT_NUMBER_GAP}) IS TRUE"
    is_plausible_local_match = (
        f"{is_local} AND (number IS NULL OR share IS NOT NULL OR {is_adjacent})"
    )
    best_match_df = keep_latest(
        matches_df,
        ["address_key"],
        [
            "likeness",
            is_plausible_local_match,
            is_adjacent,
            is_local,
            "count",
            "street",
            "number",
        ],
    )
    return best_match_df.selectExpr(
        "address_key",
        f"{_match_struct(level, _STREET_KEYS, x, y, confidence)} AS on_street",
    )


def _find_adjacent_houses(queries_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the nearest known houses `below` and `above` each queried number, plus the street centroid.

    Unknown streets are dropped. Editions are exploded after repartitioning, so each street is shuffled only once.
    """
    _, *location_keys = _STREET_KEYS
    houses_df = entries_df.selectExpr(
        *location_keys, "number", "editions", "longitude AS x", "latitude AS y"
    )
    houses_df = with_columns(
        houses_df, xs="bigint(x IS NOT NULL)", ys="bigint(y IS NOT NULL)"
    )
    query_numbers_df = queries_df.selectExpr(
        *location_keys, "number", "array(edition) AS editions", "true AS is_asked"
    )
    aggregations = to_named_columns(
        **{name: f"sum({name})" for name in ("x", "y", "xs", "ys")},
        is_asked="bool_or(is_asked)",
    )
    # Pre-aggregate by house number to limit skew: a street has at most 100,000 numbers regardless of listing count.
    merged_df = (
        houses_df.unionByName(query_numbers_df, allowMissingColumns=True)
        .groupBy(*location_keys, "number", "editions")
        .agg(*aggregations)
    )
    numbers_df = (
        _explode_editions(repartition_by_keys(merged_df, location_keys))
        .groupBy(*_STREET_KEYS, "number")
        .agg(*aggregations)
    )
    house_expr = "if(xs IS NULL, NULL, struct(number, try_divide(x, xs) AS x, try_divide(y, ys) AS y)) AS house"
    street_partition = f"PARTITION BY {comma_separated(reversed(_STREET_KEYS))}"
    numbered_house_expr = "if(number IS NULL, NULL, house)"
    adjacent_df = with_columns(
        numbers_df.selectExpr(*_STREET_KEYS, "number", "is_asked", house_expr),
        below=f"last({numbered_house_expr}, true) OVER ({street_partition} ORDER BY number NULLS FIRST)",
        above=f"last({numbered_house_expr}, true) OVER ({street_partition} ORDER BY number DESC NULLS FIRST)",
        middle_x=f"avg(house.x) OVER ({street_partition})",
        middle_y=f"avg(house.y) OVER ({street_partition})",
    )
    return adjacent_df.where("is_asked AND middle_x IS NOT NULL").drop(
        "is_asked", "house"
    )


def _match_struct(
    level: str, area_keys: list[str], x: str, y: str, confidence: str
) -> str:
    name_columns = comma_separated(
        key for key in reversed(area_keys) if key != "edition"
    )
    place_expr = (
        f"array_join(array_remove(array({name_columns}), {_TOWN_WIDE_SCOPE}), ', ')"
        if area_keys
        else "string(NULL)"
    )
    return f"""struct(
        {level} AS match_level, {place_expr} AS matched_place,
        {x} AS longitude, {y} AS latitude, {confidence} AS confidence)"""
