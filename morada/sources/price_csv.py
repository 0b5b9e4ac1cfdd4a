"""Parse house-price CSV files at `prices/<name>.csv`. Malformed lines are quarantined without rejecting the file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, with_columns_no_pushdown, comma_separated


class FieldSpec(NamedTuple):
    """A field's validation regex and the SQL template that converts its raw text (`{}`) to a typed value."""

    pattern: str
    conversion: str


INTEGER_FIELD = FieldSpec("[0-9]+", "try_cast({} AS BIGINT)")
YES_NO_FIELD = FieldSpec("yes|no", "({} = 'yes')")
FURNISHING_FIELD = FieldSpec("furnished|semi-furnished|unfurnished", "{}")

# The columns of a house-price file, in order.
HOUSE_FIELDS = {
    "price": INTEGER_FIELD,
    "area": INTEGER_FIELD,
    "bedrooms": INTEGER_FIELD,
    "bathrooms": INTEGER_FIELD,
    "stories": INTEGER_FIELD,
    "mainroad": YES_NO_FIELD,
    "guestroom": YES_NO_FIELD,
    "basement": YES_NO_FIELD,
    "hotwaterheating": YES_NO_FIELD,
    "airconditioning": YES_NO_FIELD,
    "parking": INTEGER_FIELD,
    "prefarea": YES_NO_FIELD,
    "furnishingstatus": FURNISHING_FIELD,
}

# Read each line as a single column so that malformed lines can be quarantined verbatim.
_UNUSED_DELIMITER = "\x1f\x1e\x1d"


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Split landing files into `(path, line)` rows, skipping headers and blank lines."""
    lines = files.where(r"path RLIKE r'\Aprices/[^/]*\.csv\z'").selectExpr(
        "path",
        r"posexplode_outer(split(make_valid_utf8(string(content)), r'\r?\n')) AS (line_no, line)",
    )
    return lines.where("line_no > 0 AND line != ''").drop("line_no")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(path, line)` rows directly from a folder of CSV files of any size, which Spark splits across tasks."""
    reader = spark.read.options(
        header=True, sep=_UNUSED_DELIMITER, quote="", pathGlobFilter="*.csv"
    )
    file_name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return reader.csv(folder, "line string").selectExpr(
        f"concat('prices/', {file_name}) AS path", "line"
    )


def parse_houses(lines: DataFrame) -> DataFrame:
    """Add typed columns and a `valid` flag, true when a line has exactly the expected fields, all well formed."""
    line_pattern = ",".join(
        f'(?:{field.pattern}|"(?:{field.pattern})")' for field in HOUSE_FIELDS.values()
    )
    tokenized = with_columns_no_pushdown(
        lines,
        texts=rf"""if(line RLIKE r'\A{line_pattern}\z', split(replace(line, '"'), ','), NULL)""",
    )
    field_exprs = {
        name: field.conversion.format(f"texts[{i}]")
        for i, (name, field) in enumerate(HOUSE_FIELDS.items())
    }
    all_not_null = (
        f"least({comma_separated(f'{name} IS NOT NULL' for name in HOUSE_FIELDS)})"
    )
    return with_columns(
        with_columns(tokenized, **field_exprs), valid=all_not_null
    ).drop("texts")


def filter_valid_houses(parsed: DataFrame) -> DataFrame:
    """Return the valid rows with their typed columns and source file path."""
    return parsed.where("valid").select("path", *HOUSE_FIELDS)


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the path and raw text of every line that failed validation."""
    return parsed.where("NOT valid").select("path", "line")
