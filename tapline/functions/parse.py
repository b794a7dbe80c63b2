"""Parsing of delimited text, wall-clock times and numbers as column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation
and never raises on bad input: unparseable values become NULL and the caller decides whether
that is a failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Private-use character that never occurs in the data; fields are cut at it.
_FIELD_BREAK = "\ue000"

# strftime directives this library understands, with the regex each one accepts. Numbers other
# than the year may be written without their leading zero.
STRFTIME_FIELDS = {
    "%Y": r"(\d{4})",
    "%m": r"(\d{1,2})",
    "%d": r"(\d{1,2})",
    "%H": r"(\d{1,2})",
    "%M": r"(\d{1,2})",
    "%S": r"(\d{1,2})",
}

# A decimal number with an optional sign and an optional fractional part after a point.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# An integer in decimal digits with an optional sign and optional surrounding spaces.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return left by CRLF files."""
    ln = _col(line)
    return F.when(F.instr(ln, "\r") > 0, F.regexp_replace(ln, "\r$", "")).otherwise(ln)


def unquote(field: Column) -> Column:
    """Remove the surrounding double quotes of a quoted CSV field and undo doubled quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column | str, sep: Column | str) -> Column:
    """Split one line of delimited text into an array of fields.

    sep is ',' or a tab (the two characters backslash-t also mean a tab). Comma-separated lines
    honour double quotes, with "" standing for a quote inside a quoted field; tab-separated lines
    are split on every tab.
    """
    ln, sp = _col(line), _col(sep)
    # Cut at the quotes, every other part lies outside them; only the commas there end a field.
    parts = F.transform(F.split(ln, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit(_FIELD_BREAK))).otherwise(part))
    quoted = F.transform(F.split(F.array_join(parts, '"'), _FIELD_BREAK, -1), unquote)
    # Most lines hold no quote at all; those are cut at every comma without a regex.
    comma = F.when(F.instr(ln, '"') == 0, F.split(ln, ",", -1)).otherwise(quoted)
    tab = F.split(ln, "\t", -1)
    return F.when(sp == ",", comma).when(sp.isin("\t", "\\t"), tab)


def strftime_regex(fmt: Column | str) -> Column:
    """Translate a strftime-style format of numeric directives into an anchored regex.

    All other characters stand for themselves. A format with another directive, or with two that touch, so
    that their digits can't be told apart, raises an error when it is used.
    """
    out = F.when(_col(fmt).rlike("%[^YmdHMS]|%$|%.%"), F.raise_error(F.concat(F.lit("unreadable time format: "), _col(fmt))))
    out = out.otherwise(F.regexp_replace(_col(fmt), r"([^%\w\s])", r"\\$1"))
    for directive, pattern in STRFTIME_FIELDS.items():
        out = F.replace(out, F.lit(directive), F.lit(pattern))
    return F.concat(F.lit("^"), out, F.lit("$"))


def _directive_group(fmt: Column, directive: str) -> Column:
    """1-based index of the directive among the format's directives, NULL when absent."""
    before = F.substring_index(fmt, directive, 1)
    index = F.length(before) - F.length(F.replace(before, F.lit("%"), F.lit(""))) + 1
    return F.when(F.instr(fmt, directive) > 0, index)


# Directives of a time layout and the names of their group-index columns, in order.
LAYOUT_DIRECTIVES = {"%Y": "g_year", "%m": "g_month", "%d": "g_day", "%H": "g_hour", "%M": "g_minute", "%S": "g_second"}


def time_layout(fmt: Column | str) -> dict[str, Column]:
    """The regex of a strftime format and the group index of each directive, as columns.

    Computed once per format (for example once per file spec) and passed to parse_with_layout.
    """
    f = _col(fmt)
    layout = {"time_regex": strftime_regex(f)}
    for directive, name in LAYOUT_DIRECTIVES.items():
        layout[name] = _directive_group(f, directive)
    return layout


def parse_with_layout(text: Column | str, regex: Column, groups: list[Column]) -> Column:
    """Parse text with a precomputed layout (regex and group indices of Y, m, d, H, M, S)."""
    t = _col(text)
    digits = F.regexp_extract_all(t, F.lit(r"(\d+)"), 1)

    def part(group: Column, default: int | None) -> Column:
        value = F.try_element_at(digits, group).try_cast("int")
        return value if default is None else F.coalesce(value, F.lit(default))

    year, month, day = (part(g, None) for g in groups[:3])
    hour, minute, second = (part(g, 0) for g in groups[3:])
    # Unlike regexp_like, this compiles the regex only when it differs from that of the row before.
    fits = F.coalesce(F.regexp_instr(t, regex) > 0, F.lit(False))
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(fits & in_range, stamp)


def parse_wallclock(text: Column | str, fmt: Column | str) -> Column:
    """Parse text with a per-row strftime format into TIMESTAMP_NTZ; NULL when it doesn't fit.

    The result is wall-clock time whatever the session time zone, so times in a daylight-saving
    gap are kept as written. Impossible dates and times (month 13, 30 February, second 60) are NULL.
    """
    t, f = _col(text), _col(fmt)
    digits = F.regexp_extract_all(t, F.lit(r"(\d+)"), 1)

    def part(directive: str, default: int | None) -> Column:
        group = _directive_group(f, directive)
        value = F.try_element_at(digits, group).try_cast("int")
        return value if default is None else F.coalesce(value, F.lit(default))

    year, month, day = part("%Y", None), part("%m", None), part("%d", None)
    hour, minute, second = part("%H", 0), part("%M", 0), part("%S", 0)
    fits = F.coalesce(F.regexp_like(t, strftime_regex(f)), F.lit(False))
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(fits & in_range, stamp)


def parse_iso_wallclock(text: Column | str, allow_zulu: bool = True) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss (optionally followed by one Z) into TIMESTAMP_NTZ, else NULL."""
    t = _col(text)
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}" + ("Z?$" if allow_zulu else "$")

    def part(start: int, length: int = 2) -> Column:  # of a text that fits, in which every part has its place
        return F.substring(t, start, length).try_cast("int")

    fits = F.coalesce(t.rlike(pattern), F.lit(False))
    in_range = (part(12) < 24) & (part(15) < 60) & (part(18) < 60)
    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6), part(9), part(12), part(15), part(18))
    return F.when(fits & in_range, stamp)


def parse_decimal(text: Column | str) -> Column:
    """A decimal number written with an optional point, as DOUBLE; NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """An integer with optional sign and surrounding spaces, as BIGINT; NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast("bigint"))
