"""Date and time parsing and Brazilian localisation, independent of the session time zone."""

from morada.functions.sql import literal, literal_array

LOCAL_ZONE = "America/Sao_Paulo"

# Text of the "last updated" banner.
BANNER_PREFIX = "Última atualização: "
BANNER_NEVER = "Não atualizado ainda"
MONTH_NAMES = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()

_LOG_TIMESTAMP_PATTERN = (
    r"(?U)\A\s*+((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6})"
    r"(?:Z|([+-])([01][0-9]|2[0-3]):?([0-5][0-9]))\s*+\z"
)


def to_local_timestamp(timestamp: str, time_zone: str = LOCAL_ZONE) -> str:
    """Convert a timestamp to local time in `time_zone`, as a `TIMESTAMP_NTZ`."""
    utc_timestamp = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    return f"convert_timezone('UTC', {literal(time_zone)}, {utc_timestamp})"


def to_local_date(timestamp: str, time_zone: str = LOCAL_ZONE) -> str:
    """Convert a timestamp to its calendar date in `time_zone`."""
    return f"date({to_local_timestamp(timestamp, time_zone)})"


def parse_log_timestamp(line: str) -> str:
    """A line such as `2024-10-02 08:15:40.25-03:00` as an instant; null unless it names a real time and offset."""
    local_time, sign, hours, minutes = (
        f"regexp_extract({line}, r'{_LOG_TIMESTAMP_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    offset_minutes = (
        f"60 * int(concat({sign}, '0', {hours})) + int(concat({sign}, '0', {minutes}))"
    )
    parsed_as_utc = f"try_cast(concat(nullif({local_time}, ''), 'Z') AS TIMESTAMP)"
    return f"timestamp_micros(unix_micros({parsed_as_utc}) - ({offset_minutes}) * 60000000L)"


def format_freshness_banner(timestamp: str, time_zone: str = LOCAL_ZONE) -> str:
    """`Última atualização: 05 de novembro de 2024, 14:03:09`, or a notice that there was no update."""
    local_ts = to_local_timestamp(timestamp, time_zone)
    month_name = f"element_at({literal_array(MONTH_NAMES)}, month({local_ts}))"
    format_args = f"day({local_ts}), {month_name}, year({local_ts}), hour({local_ts}), minute({local_ts}), second({local_ts})"
    banner = f"format_string('{BANNER_PREFIX}%02d de %s de %d, %02d:%02d:%02d', {format_args})"
    return f"if({timestamp} IS NULL, '{BANNER_NEVER}', {banner})"
