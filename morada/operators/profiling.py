"""Data profiling for raw records: which payload keys the site uses, and how many values parse successfully."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from morada.functions.parsing import (
    parse_area,
    parse_count,
    parse_count_or_zero,
    parse_money,
)
from morada.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_named_columns,
    quoted,
)
from morada.operators.joins import join_summary
from morada.operators.normalization import (
    LISTING_FIELDS,
    RECORD_PAYLOAD,
    get_columns_by_rule,
    conform_records,
)


def flatten_cells(records: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Flatten and unpivot all non-ID columns of nested records into `column_name` and `value` rows.

    Struct fields and map keys become dotted, lowercase names. If map keys collide after lowercasing, the
    first in code-point order is used. A null map value still produces a row; a null column does not.
    """
    cell_exprs = [
        _flatten_expr(quoted(field.name), field.name.lower(), field.dataType)
        for field in records.schema
        if field.name not in id_columns
    ]
    return records.selectExpr(
        *id_columns, f"inline(concat({comma_separated(cell_exprs)}))"
    )


def flatten_columns(records: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Flatten nested records into wide format, with one column per flattened name found in the data."""
    return (
        flatten_cells(records, id_columns)
        .groupBy(*id_columns)
        .pivot("column_name")
        .agg(F.max("value"))
    )


def _flatten_expr(value: str, name: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_exprs = [
            _flatten_expr(
                f"{value}.{quoted(f.name)}", f"{name}.{f.name.lower()}", f.dataType
            )
            for f in data_type
        ]
        return f"concat({comma_separated(field_exprs)})"
    if isinstance(data_type, MapType):
        sorted_entries = f"sort_array(transform(map_entries({value}), e -> struct(lower(e.key) AS field, e.key, e.value)))"
        deduplicated_entries = (
            "filter(entries, (e, i) -> NOT e.field <=> get(entries, i - 1).field)"
        )
        cell_expr = f"struct(concat({literal(name + '.')}, e.field) AS column_name, string(e.value) AS value)"
        array_expr = f"transform(array({sorted_entries}), entries -> transform({deduplicated_entries}, e -> {cell_expr}))[0]"
    else:
        array_expr = (
            f"array(struct({literal(name)} AS column_name, string({value}) AS value))"
        )
    return f"if({value} IS NULL, array(), {array_expr})"


def build_key_catalog(records: DataFrame) -> DataFrame:
    """Profile each lowercased payload key per market: frequency, non-empty count, case variants and first/last seen."""
    # Non-empty values sort first, so a record's first entry for a field shows whether any case variant is populated.
    entry_expr = "struct(lower(e.key) AS field, coalesce(e.value = '', true) AS blank, e.key AS spelling)"
    entries_df = with_columns(
        records,
        entries=f"sort_array(transform(map_entries({RECORD_PAYLOAD}), e -> {entry_expr}))",
    )
    flagged_entry_expr = "struct(e.field, e.blank, e.spelling, NOT e.field <=> get(entries, i - 1).field AS leads)"
    keys_df = entries_df.selectExpr(
        "transacao",
        "scraped_at",
        f"inline(transform(entries, (e, i) -> {flagged_entry_expr}))",
    )
    catalog_df = keys_df.groupBy("transacao", "field").agg(
        *to_named_columns(
            records="count_if(leads)",
            filled="count_if(leads AND NOT blank)",
            spellings="count(DISTINCT spelling)",
            first_seen="min(scraped_at)",
            last_seen="max(scraped_at)",
        )
    )
    market_sizes_df = records.groupBy("transacao").agg(
        *to_named_columns(market_size="count(*)")
    )
    return join_summary(
        catalog_df, market_sizes_df, ["transacao"], ["field"]
    ).selectExpr(
        "transacao",
        "field",
        "records",
        "filled",
        "records / market_size AS share",
        "spellings",
        "first_seen",
        "last_seen",
    )


def audit_parsing(records: DataFrame) -> DataFrame:
    """Count missing, parsed and rejected values per market and numeric column, and report the top rejected value."""
    rules = {
        name: LISTING_FIELDS[name].rule
        for name in get_columns_by_rule(parse_money, parse_area, parse_count)
    }
    rules |= dict.fromkeys(get_columns_by_rule(parse_count_or_zero), parse_count)
    cell_exprs = comma_separated(
        f"struct('{name}' AS column_name, {name} AS text, {rule(name)} IS NOT NULL AS parses)"
        for name, rule in rules.items()
    )
    parse_results_df = conform_records(records).selectExpr(
        "transacao", f"inline(array({cell_exprs}))"
    )
    counts_df = parse_results_df.groupBy(
        "transacao",
        "column_name",
        "parses",
        *to_named_columns(reject="if(parses, NULL, text)"),
    ).count()
    return counts_df.groupBy("transacao", "column_name").agg(
        *to_named_columns(
            absent="sum(if(NOT parses AND reject IS NULL, count, 0))",
            parsed="sum(if(parses, count, 0))",
            rejected="sum(if(reject IS NULL, 0, count))",
            top_rejected="min(if(reject IS NULL, NULL, struct(-count AS rarity, reject))).reject",
            top_rejected_count="max(if(reject IS NULL, 0, count))",
        )
    )
