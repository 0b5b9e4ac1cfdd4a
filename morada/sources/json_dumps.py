"""Read whole-file JSON dumps of scraped records from `dumps/<market>/<name>.json`.

Loading is all-or-nothing: a dump must be a single UTF-8 array of objects, with unquoted NaN allowed.
Large dumps are split at record boundaries (see `json_blocks`), which gives the same result as parsing them whole.
"""

from pyspark.sql import DataFrame

from morada.functions.sql import with_columns
from morada.session import materialize
from morada.sources.json_blocks import find_element_ranges
from morada.sources.landing import LandingFiles
from morada.sources.tables import stage

# Read fields as variants to distinguish the string "1" from the number 1, and "NaN" from NaN.
RECORD_SCHEMA = """struct<
    url_imovel: variant, url: variant, content: map<string, variant>, conteudo: map<string, variant>>"""

_INVALID_ARRAY_REASON = "not one complete JSON array of objects"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'true')"
)


def read_dumps(landing_files: LandingFiles) -> DataFrame:
    """Parse dumps like `parse_dumps`, returning one materialized row per split with its `first_record` index.

    If any split is malformed, all splits of that dump get the same `reason` and null `records`.
    """
    parsed_df = materialize(
        parse_dumps(landing_files.contents_up_to(landing_files.block_bytes))
    )
    is_large = f"size > {landing_files.block_bytes}"
    columns = ("path", "transacao", "reason", "first_record", "records")
    small_dumps = with_columns(
        parsed_df.where(f"NOT {is_large}"), first_record="0L"
    ).select(*columns)
    large_dumps = parsed_df.where(is_large)
    if large_dumps.isEmpty():
        return small_dumps

    ranges = landing_files.read_ranges(
        find_element_ranges(
            landing_files.read_blocks(large_dumps.select("path", "size"))
        )
    )
    bracketed_expr = (
        "concat(binary(if(start > 0, '[', '')), content, binary(if(is_last, '', ']')))"
    )
    splits = stage(parse_dumps(with_columns(ranges, content=bracketed_expr)))
    # A split with no records parses as a valid array, but implies a dangling comma in a multi-split file.
    reason_expr = f"if(start = stop OR size(records) = 0 AND (start > 0 OR NOT is_last), '{_INVALID_ARRAY_REASON}', reason)"
    split_metadata = splits.selectExpr(
        "path",
        "start",
        f"min({reason_expr}) OVER (PARTITION BY path) AS reason",
        "sum(array_size(records)) OVER (PARTITION BY path ORDER BY start) - array_size(records) AS first_record",
    )
    validated_splits = splits.drop("reason").join(
        stage(split_metadata), ["path", "start"]
    )
    return small_dumps.union(
        with_columns(
            validated_splits, records="if(reason IS NULL, records, NULL)"
        ).select(*columns)
    )


def parse_dumps(files: DataFrame) -> DataFrame:
    """Parse each dump, replacing `content` with `transacao` and either its `records` or the `reason` it is malformed."""
    dumps = files.where(r"path RLIKE r'\Adumps/[^/]+/[^/]*\.json\z'").selectExpr(
        "* EXCEPT (content)",
        "split_part(path, '/', 2) AS transacao",
        "try_validate_utf8(string(content)) AS text",
    )
    reason_expr = f"""CASE
        WHEN text IS NULL THEN 'not UTF-8'
        WHEN text = '' THEN 'empty file'
        WHEN NOT {_is_array_of_objects("text")} THEN '{_INVALID_ARRAY_REASON}'
        WHEN {_has_bare_infinity("text")} THEN 'an infinite number, which JSON does not have'
    END"""
    record_expr = f"""struct(
        {_variant_to_string("r.url_imovel")} AS url_imovel, {_variant_to_string("r.url")} AS url,
        {_to_string_map("r.content")} AS content, {_to_string_map("r.conteudo")} AS conteudo)"""
    records_expr = f"transform(from_json(text, 'array<{RECORD_SCHEMA}>', {_STRICT_JSON_OPTIONS}), r -> {record_expr})"
    return with_columns(
        with_columns(dumps, reason=reason_expr),
        records=f"if(reason IS NULL, {records_expr}, NULL)",
    ).drop("text")


def explode_dump_records(dumps: DataFrame) -> DataFrame:
    """Explode valid dumps into rows with the `detail_records` schema, numbered from 0 within each file."""
    exploded_df = dumps.selectExpr(
        "path", "transacao", "first_record", "posexplode(records) AS (position, record)"
    )
    return exploded_df.selectExpr(
        "path", "first_record + position AS record_no", "transacao", "record.*"
    )


def malformed_dumps(dumps: DataFrame) -> DataFrame:
    """Return the path and failure reason of each malformed dump."""
    return dumps.where("reason IS NOT NULL").select("path", "reason").distinct()


def _is_array_of_objects(text: str) -> str:
    """Build a SQL predicate that checks `text` is exactly one JSON array of objects.

    `from_json` alone is too lenient. It tolerates errors inside the fields it reads, so this pass reads no
    data fields. It also ignores content after the first value, so the text's own hash, which it cannot contain,
    is appended as a sentinel. Finding the sentinel as the next value proves the whole text was one array.
    """
    with_sentinel = f"""concat('[', {text}, ',[{{"_end":"', md5({text}), '"}}]]')"""
    parsed_expr = f"from_json({with_sentinel}, 'array<array<struct<_end: string>>>', {_STRICT_JSON_OPTIONS})"
    is_valid = f"get(get(arrays, 1), 0)._end = md5({text}) AND forall(get(arrays, 0), r -> r IS NOT NULL)"
    return f"(forall(array({parsed_expr}), arrays -> {is_valid}) IS TRUE)"


def _has_bare_infinity(text: str) -> str:
    """Build a SQL predicate that detects unquoted Infinity or INF, which the option that allows NaN also accepts.

    No other JSON token outside a string contains a capital I.
    """
    outside_strings = rf"""regexp_replace({text}, r'"(?:[^"\\]++|\\.)*+"', '')"""
    return f"((contains({text}, 'Inf') OR contains({text}, 'INF')) AND contains({outside_strings}, 'I'))"


def _variant_to_string(variant: str) -> str:
    """Build a SQL expression that returns the variant's value if it is a JSON string, and null otherwise."""
    return (
        f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN string({variant}) END"
    )


def _to_string_map(variant_map: str) -> str:
    """Build a SQL expression that converts a variant map to a string map, keeping the last value of duplicate keys."""
    reversed_entries = f"reverse(map_entries({variant_map}))"
    deduplicated_entries = (
        "filter(entries, (e, i) -> array_position(entries.key, e.key) = i + 1)"
    )
    string_map = f"map_from_entries(transform({deduplicated_entries}, e -> struct(e.key, {_variant_to_string('e.value')})))"
    return f"transform(array({reversed_entries}), entries -> {string_map})[0]"
