"""Column expressions that parse one CSV line into typed fields.

The rules are those of RFC 4180 with the delivery's own NULL token: fields are
separated by commas, a field may be quoted with ``"`` (a quote inside is
doubled), the unquoted token ``NA`` and an unquoted empty field are NULL, and a
quoted field is text exactly as written (so a quoted ``"NA"`` is the text NA).

Everything is a built-in column expression: parsing runs inside the JVM, one
pass over the lines, with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StringType, StructType

# One CSV field: a quoted field with doubled inner quotes, or a run without quotes or commas.
FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^",]*+'
# A whole line: one or more fields separated by commas, nothing else.
LINE_PATTERN = rf"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+$"
# A field together with the comma in front of it (the line is given a leading comma).
SEPARATED_FIELD_PATTERN = rf",({FIELD_PATTERN})"

NULL_TOKEN = "NA"
# Integers: optional sign and digits, blanks allowed around them.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Decimals: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*$"

# Reasons for setting a line aside.
REASON_EMPTY = "empty"
REASON_FIELDS = "fields"
REASON_TYPE = "type"


def strip_trailing_cr(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(line: Column) -> Column:
    """Array of raw field texts, quotes still on. Only meaningful when the line
    matches :data:`LINE_PATTERN`."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(SEPARATED_FIELD_PATTERN), F.lit(1))


def is_quoted(raw: Column) -> Column:
    return raw.startswith('"')


def field_text(raw: Column) -> Column:
    """Field value as text: quotes removed and doubled quotes undone; the unquoted
    NULL token and an unquoted empty field give NULL."""
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(is_quoted(raw), inner).when((raw == NULL_TOKEN) | (raw == ""), F.lit(None).cast("string")).otherwise(raw)


def convert(text: Column, data_type: DataType) -> tuple[Column, Column]:
    """Typed value of a field text and whether the conversion failed."""
    if isinstance(data_type, StringType):
        return text, F.lit(False)
    if isinstance(data_type, (IntegerType, LongType)):
        shape_ok = text.rlike(INTEGER_PATTERN)
    elif isinstance(data_type, DecimalType):
        shape_ok = text.rlike(DECIMAL_PATTERN)
    else:
        raise TypeError(f"no CSV conversion for {data_type}")
    value = F.when(shape_ok, F.trim(text).try_cast(data_type))
    failed = text.isNotNull() & value.isNull()
    return value, failed


def parse_lines(df: DataFrame, text: str, schema: StructType) -> DataFrame:
    """Add the typed fields of the CSV line in column ``text`` under their
    schema names, plus ``reason``: NULL for a well-formed line, else why it is
    set aside. The other columns of ``df`` are kept in front.

    The work is staged over three projections so that the field array is
    extracted once per line and each field is decoded once, instead of one
    giant expression that would repeat the extraction per field.
    """
    keep = [c for c in df.columns]
    width = len(schema.fields)
    line = strip_trailing_cr(F.col(text))
    split = df.select(*keep, line.alias("_line"), split_fields(line).alias("_raw"))
    shaped = split.select(
        *keep,
        "_line",
        (F.col("_line").rlike(LINE_PATTERN) & (F.size("_raw") == width)).alias("_shape_ok"),
        *[field_text(F.get(F.col("_raw"), i)).alias(f"_t{i}") for i in range(width)],
    )
    typed, failures = [], []
    for i, f in enumerate(schema.fields):
        value, failed = convert(F.col(f"_t{i}"), f.dataType)
        typed.append(F.when(F.col("_shape_ok"), value).alias(f.name))
        failures.append(failed)
    any_failed = failures[0]
    for failed in failures[1:]:
        any_failed = any_failed | failed
    reason = (
        F.when(F.col("_line") == "", F.lit(REASON_EMPTY))
        .when(~F.col("_shape_ok"), F.lit(REASON_FIELDS))
        .when(any_failed, F.lit(REASON_TYPE))
    )
    # The typed fields leave through a generator: a later filter on ``reason``
    # cannot be pushed below it, so the parse is never inlined into a filter
    # expression that would extract the fields once per field.
    row = F.struct(*typed, reason.alias("reason"))
    return shaped.select(*keep, F.inline(F.array(row)))
