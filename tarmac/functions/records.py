"""Column expressions for delimited flight records.

A flight record is one text line with twelve comma-separated fields:

    flight_date, airline_id, flight_number, origin, dest, dep_time,
    dep_delay, arr_time, arr_delay, air_time, distance, row_id

Lines are split literally at every delimiter: no quoting, no trimming, and
empty fields (trailing ones included) are kept, so ``a,,b,`` has four fields
and ``"p,q",3`` has three.  A field is an *integer* when, after trimming
outer white space, it is an optional sign followed by ASCII digits and the
value fits in 64 bits.  Anything else ('', '7.0', '1_0', 'NA', non-ASCII
digits, 20-digit numbers) is not an integer and yields null.

All helpers return native Spark expressions, so they run inside whole-stage
code generation and work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a flight record, by 0-based position.
FLIGHT_FIELDS = (
    "flight_date",
    "airline_id",
    "flight_number",
    "origin",
    "dest",
    "dep_time",
    "dep_delay",
    "arr_time",
    "arr_delay",
    "air_time",
    "distance",
    "row_id",
)
FLIGHT_DATE = 0
ORIGIN = 3
DEST = 4
DEP_DELAY = 6
ARR_DELAY = 8
AIR_TIME = 9

# The white space an integer field may carry around it: space, tab, newline,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, delimiter: str = ",") -> Column:
    """Split a line at every occurrence of ``delimiter``, keeping empty fields."""
    return F.split(_col(line), "\\Q" + delimiter + "\\E", -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a field array; null when the line is shorter."""
    return F.get(_col(fields), index)


def line_field(line: Column | str, index: int, delimiter: str = ",") -> Column:
    """Field ``index`` (0-based) of a delimited line, without splitting it.

    Null when the line has fewer than ``index`` delimiters.  Reports read
    three or four fields of a line that may end in kilobytes of free text;
    locating them with ``substring_index`` allocates no array, and stays
    cheap even where the optimizer repeats the expression inside a filter
    it pushed below the projection.
    """
    line = _col(line)
    if index == 0:
        return F.substring_index(line, delimiter, 1)
    head = F.substring_index(line, delimiter, index + 1)
    present = F.substring_index(line, delimiter, index) != line
    return F.when(present, F.substring_index(head, delimiter, -1))


def field_count(line: Column | str, delimiter: str = ",") -> Column:
    """Number of fields of a delimited line (delimiters plus one)."""
    line = _col(line)
    return F.floor((F.length(line) - F.length(F.replace(line, F.lit(delimiter), F.lit("")))) / len(delimiter)).cast("int") + 1


def strict_long(text: Column | str) -> Column:
    """The text as a BIGINT when it is a strict integer, else null."""
    # No regex: trim exactly the white-space set of the rule, require a sign or
    # digit first and a digit last (try_cast alone would also skip control
    # characters at the ends), and let try_cast reject anything else inside,
    # decimals and values beyond 64 bits included.
    trimmed = F.btrim(_col(text), F.lit(WHITE_SPACE))
    first = F.substring(trimmed, 1, 1)
    last = F.substring(trimmed, -1, 1)
    shaped = (first.isin("+", "-") | ((first >= "0") & (first <= "9"))) & (last >= "0") & (last <= "9")
    return F.when(shaped, trimmed.try_cast("bigint"))


def strict_date(text: Column | str) -> Column:
    """The text as a DATE when it is a calendar date written yyyy-mm-dd, else null."""
    text = _col(text)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def decode_utf8(payload: Column | str) -> Column:
    """A binary payload as text when it is valid UTF-8, else null (never raises)."""
    as_text = _col(payload).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def with_flight_fields(df, line: str = "line", delimiter: str = ","):
    """Add the parsed fields the reports read.

    Adds ``n_fields``, ``origin`` (field 3) and ``dest`` (field 4) exactly as
    written, and the strict integers ``dep_delay`` (field 6), ``arr_delay``
    (field 8) and ``air_time`` (field 9); each is null when the line is too
    short.  Unused columns are pruned by the optimizer, so a report that
    reads two of them pays only for those.
    """
    text = F.col(line)
    return df.select(
        "*",
        field_count(text, delimiter).alias("n_fields"),
        line_field(text, ORIGIN, delimiter).alias("origin"),
        line_field(text, DEST, delimiter).alias("dest"),
        strict_long(line_field(text, DEP_DELAY, delimiter)).alias("dep_delay"),
        strict_long(line_field(text, ARR_DELAY, delimiter)).alias("arr_delay"),
        strict_long(line_field(text, AIR_TIME, delimiter)).alias("air_time"),
    )


def is_usable(arr_delay: Column | str = "arr_delay") -> Column:
    """A record is usable when it has field 8 and field 8 is an integer."""
    return _col(arr_delay).isNotNull()


def is_late(arr_delay: Column | str = "arr_delay") -> Column:
    """Late means an integer arrival delay strictly above zero (null otherwise)."""
    return _col(arr_delay) > 0


def typed_flight_record(line: Column | str, delimiter: str = ",") -> list[Column]:
    """The twelve typed columns of a record line (see ``FLIGHT_FIELDS``).

    origin and dest keep their text exactly; field 0 is a date; the other
    fields are strict integers.  Field 11 is trimmed like every integer, so a
    carriage return left by a CRLF file does not spoil it.
    """
    out = []
    for index, name in enumerate(FLIGHT_FIELDS):
        raw = line_field(line, index, delimiter)
        if index == FLIGHT_DATE:
            out.append(strict_date(raw).alias(name))
        elif index in (ORIGIN, DEST):
            out.append(raw.alias(name))
        else:
            out.append(strict_long(raw).alias(name))
    return out


def has_at_least_fields(line: Column | str, count: int, delimiter: str = ",") -> Column:
    """True when the line has ``count`` or more fields (scans only up to that delimiter)."""
    line = _col(line)
    return F.lit(True) if count <= 1 else F.substring_index(line, delimiter, count - 1) != line


def record_is_valid(record_cols: dict[str, Column], exact_count: Column) -> Column:
    """True when the line has the right field count and every typed field parsed."""
    ok = exact_count
    for name in FLIGHT_FIELDS:
        if name in ("origin", "dest"):
            continue
        ok = ok & record_cols[name].isNotNull()
    return ok


_PLAIN_NUMBER = r"[ \t\n\x0b\f\r]*[+-]?[0-9]{1,18}[ \t\n\x0b\f\r]*"


def is_valid_line(line: Column | str, numbers: tuple[int, ...] = (1, 2, 5, 6, 7, 8, 9, 10, 11), fields: int = 12, more: bool = False) -> Column:
    """True when field 0 is a date, the fields in ``numbers`` are integers and there are ``fields`` fields.

    The defaults describe a valid record; with ``more`` further fields may
    follow.  For use in filters: one pattern decides for nearly every line,
    while a filter on parsed fields would parse them all, and again behind it.
    """
    line = _col(line)
    # Numbers of up to 18 digits fit in 64 bits; lines with longer ones are looked at more closely.
    parts = ["[^,]*", *(_PLAIN_NUMBER if i in numbers else "[^,]*" for i in range(1, fields))]
    plain = line.rlike("^" + ",".join(parts) + (r"(,|\z)" if more else r"\z"))
    pieces = split_fields(line)
    enough = F.size(pieces) >= fields if more else F.size(pieces) == fields
    parsed = F.transform(pieces, lambda text, i: ~i.isin(*numbers) | strict_long(text).isNotNull())
    return strict_date(line_field(line, FLIGHT_DATE)).isNotNull() & F.when(plain, True).otherwise(enough & F.forall(parsed, lambda ok: ok))


# The same rules in DuckDB SQL, for reference queries over the same tables.
# Lists are 1-based there, so field i is f[i + 1].
SQL_WHITE_SPACE = r"[ \t\n\r\x0B\f]*"
SQL_STRICT_INTEGER = (
    "(CASE WHEN regexp_full_match({0}, '" + SQL_WHITE_SPACE + "[+-]?[0-9]+" + SQL_WHITE_SPACE + "') "
    "THEN TRY_CAST(regexp_extract({0}, '[+-]?[0-9]+') AS BIGINT) END)"
)


def sql_strict_integer(expr: str) -> str:
    """DuckDB expression: ``expr`` as a strict integer, else NULL."""
    return SQL_STRICT_INTEGER.format(expr)


def sql_flight_records(source: str, line: str = "line") -> str:
    """DuckDB query adding f, n_fields, origin, dest, dep_delay, arr_delay, air_time to ``source``."""
    return (
        f"SELECT *, len(f) AS n_fields, f[4] AS origin, f[5] AS dest, "
        f"{sql_strict_integer('f[7]')} AS dep_delay, {sql_strict_integer('f[9]')} AS arr_delay, "
        f"{sql_strict_integer('f[10]')} AS air_time "
        f"FROM (SELECT *, string_split({line}, ',') AS f FROM {source})"
    )


def sql_message_records(source: str) -> str:
    """DuckDB query decoding ``value`` (NULL when not UTF-8) and parsing it as a flight line."""
    return sql_flight_records(f"(SELECT *, TRY(decode(value)) AS line FROM {source})")
