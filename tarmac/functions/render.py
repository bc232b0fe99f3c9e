"""Render rows as Python-literal text, with native Spark expressions.

Reports are published as the text a Python program prints for a tuple, for
example ``('LAX', {'Qtd_Atrasos': [4], 'Tempo_Atrasos': [92]})``.  The
functions here build that text from the column types: strings in Python's
``repr`` form, integers in decimal, arrays as ``[a, b]``, structs as
``{'name': value}`` dictionaries, and rows as tuples.  Everything is a
Catalyst expression, so rendering runs inside generated code on batch and
streaming DataFrames.

String rules follow ``repr``: single quotes unless the text holds a single
quote and no double quote; backslashes and the chosen quote are escaped;
tab, newline and carriage return become ``\\t``, ``\\n``, ``\\r``; other
non-printable characters become ``\\xhh``, ``\\uhhhh`` or ``\\Uhhhhhhhh``.
Printability follows the JVM's Unicode tables, so characters assigned in
a Unicode version newer than the JVM's are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python does not print as themselves: control, format, surrogate,
# private-use, unassigned, line/paragraph separators and spaces other than ' '.
_NOT_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Zs}]"


def _hex_escape(ch: Column) -> Column:
    code = F.ascii(ch)
    digits = F.lower(F.hex(code))
    return (
        F.when(code < 0x100, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
        .when(code < 0x10000, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))
    )


def python_string_literal(text: Column) -> Column:
    """Python's ``repr`` of a string column (null stays null)."""
    use_double = F.contains(text, F.lit("'")) & ~F.contains(text, F.lit('"'))
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)

    def escape(ch: Column) -> Column:
        return (
            F.when(ch == "\\", F.lit("\\\\"))
            .when(ch == quote, F.concat(F.lit("\\"), ch))
            .when(ch == "\t", F.lit("\\t"))
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\r", F.lit("\\r"))
            .when((ch != " ") & ch.rlike(_NOT_PRINTABLE), _hex_escape(ch))
            .otherwise(ch)
        )

    body = F.array_join(F.transform(chars, escape), "")
    return F.concat(quote, body, quote)


def python_literal(value: Column, data_type: T.DataType) -> Column:
    """Python literal text of a value of the given Spark type."""
    if isinstance(data_type, T.StringType):
        text = python_string_literal(value)
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        text = value.cast("string")
    elif isinstance(data_type, T.BooleanType):
        text = F.when(value, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(data_type, T.ArrayType):
        element_type = data_type.elementType
        items = F.transform(value, lambda e: python_literal(e, element_type))
        text = F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    elif isinstance(data_type, T.StructType):
        parts = []
        for i, f in enumerate(data_type.fields):
            if i:
                parts.append(F.lit(", "))
            parts.append(F.lit(_py_str(f.name) + ": "))
            parts.append(python_literal(value[f.name], f.dataType))
        text = F.concat(F.lit("{"), *parts, F.lit("}")) if parts else F.lit("{}")
    else:
        raise TypeError(f"no Python literal form for {data_type.simpleString()}")
    return F.when(value.isNull(), F.lit("None")).otherwise(text)


def _py_str(name: str) -> str:
    return repr(name)


def python_tuple_literal(columns: list[tuple[Column, T.DataType]]) -> Column:
    """Python literal text of a tuple of typed columns."""
    parts = []
    for i, (value, data_type) in enumerate(columns):
        if i:
            parts.append(F.lit(", "))
        parts.append(python_literal(value, data_type))
    if len(columns) == 1:
        parts.append(F.lit(","))
    return F.concat(F.lit("("), *parts, F.lit(")"))


def report_text(airport: Column, count: Column, minutes: Column) -> Column:
    """``(airport, {'Qtd_Atrasos': [count], 'Tempo_Atrasos': [minutes]})`` as text."""
    lists = T.StructType(
        [
            T.StructField("Qtd_Atrasos", T.ArrayType(T.LongType())),
            T.StructField("Tempo_Atrasos", T.ArrayType(T.LongType())),
        ]
    )
    nested = F.struct(F.array(count).alias("Qtd_Atrasos"), F.array(minutes).alias("Tempo_Atrasos"))
    return python_tuple_literal([(airport, T.StringType()), (nested, lists)])


def render_records(df, columns: list[str] | None = None, text: str = "text", payload: str | None = "payload"):
    """Append the tuple text of the chosen columns, and its UTF-8 bytes.

    The tuple holds ``columns`` (all columns by default) in order; the text
    column is named ``text`` and the bytes column ``payload`` (omitted when
    ``payload`` is None).
    """
    names = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    rendered = df.withColumn(text, python_tuple_literal([(F.col(n), types[n]) for n in names]))
    if payload:
        rendered = rendered.withColumn(payload, F.encode(F.col(text), "UTF-8"))
    return rendered


def sql_python_string_literal(expr: str) -> str:
    """DuckDB expression: Python's repr of a string, for reference SQL over codes and names.

    Covers the quote choice, backslash and quote escapes, tab, newline and
    carriage return, the C0 and C1 control characters, the no-break and
    other Unicode spaces, soft hyphen and byte-order mark; rarer
    non-printable characters are left as they are.
    """
    # Character code and the SQL literal of its escape (SQL strings keep backslashes as typed);
    # the backslash itself goes first.
    escapes = [(92, r"'\\'"), (9, r"'\t'"), (10, r"'\n'"), (13, r"'\r'")]
    hidden = [c for c in range(32) if c not in (9, 10, 13)] + list(range(127, 161)) + [173]
    hidden += list(range(0x2000, 0x2010)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF]
    for code in hidden:
        escapes.append((code, f"'\\x{code:02x}'" if code < 0x100 else f"'\\u{code:04x}'"))
    escaped = expr
    for code, replacement in escapes:
        escaped = f"replace({escaped}, chr({code}), {replacement})"
    quoted_single = "'''' || replace(" + escaped + ", '''', '\\''') || ''''"
    quoted_double = "'\"' || " + escaped + " || '\"'"
    return (
        f"(CASE WHEN contains({expr}, '''') AND NOT contains({expr}, '\"') "
        f"THEN {quoted_double} ELSE {quoted_single} END)"
    )


def sql_report_text(airport: str, count: str, minutes: str) -> str:
    """DuckDB expression of ``report_text``."""
    return (
        f"('(' || {sql_python_string_literal(airport)} || ', {{''Qtd_Atrasos'': [' || {count} || "
        f"'], ''Tempo_Atrasos'': [' || {minutes} || ']}})')"
    )
