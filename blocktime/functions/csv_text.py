"""Parse, cast and format records in the eleven-column flight CSV format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField

from blocktime.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

# Spark's casts also accept '2023', '5d' or 'NaN', so validate fields against these patterns before casting.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\z"

# Matches a field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_LEADING_SPACE_PATTERN = r"^\p{IsWhite_Space}"


def cast_field_sql(field: StructField) -> str:
    """Return SQL that casts the string column `field.name` to the field's type. Invalid values become null."""
    column = field.name
    match field.dataType:
        case DateType():
            return f"CASE WHEN {column} RLIKE r'{_DATE_PATTERN}' THEN try_cast({column} AS DATE) END"
        case DoubleType():
            # Fast path: nearly every flag is '0.00', and comparing strings is much cheaper than parsing them.
            return f"""CASE WHEN {column} = '0.00' THEN 0D
                WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({column} AS DOUBLE) END"""
        case IntegerType():
            return f"try_cast({column} AS INT)"
    return column


def cast_flight_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the eleven string columns to the flight schema. Invalid fields become null without dropping the row."""
    return raw_df.withColumns(
        {field.name: F.expr(cast_field_sql(field)) for field in FLIGHT_SCHEMA}
    )


def unparsable_value_exprs() -> dict[str, str]:
    """Map each date and numeric column to SQL that returns the raw string if its cast fails, otherwise null."""
    return {
        field.name: f"CASE WHEN {cast_field_sql(field)} IS NULL THEN {field.name} END"
        for field in FLIGHT_SCHEMA
        if not isinstance(field.dataType, StringType)
    }


def split_fields(line_col: str) -> Column:
    """Split a CSV line into an array of fields, preserving their quotes."""
    return F.expr(
        f"""CASE WHEN contains({line_col}, '"') THEN regexp_extract_all({line_col} || ',', r'{_FIELD_PATTERN}')
            ELSE split({line_col}, ',') END"""
    )


def extract_field(fields_col: str, index: int) -> Column:
    """Extract and unquote one field from a `split_fields` array. Empty or missing fields become null."""
    field = f"get({fields_col}, {index})"
    return F.expr(
        f"""nullif(CASE WHEN startswith({field}, '"') AND endswith({field}, '"')
            THEN replace(substr({field}, 2, length({field}) - 2), '""', '"') ELSE {field} END, '')"""
    )


def parse_flight_lines(lines_df: DataFrame, line_col: str) -> DataFrame:
    """Parse non-blank lines into a `fields` array and extract the first eleven as string flight columns.

    The columns come from a generator, which stops the optimizer from inlining their expressions into every filter.
    """
    fields_df = lines_df.filter(f"trim({line_col}) != ''").withColumn(
        "fields", split_fields(line_col)
    )
    string_cols = (
        extract_field("fields", index).alias(name)
        for index, name in enumerate(FLIGHT_COLUMNS)
    )
    return fields_df.select("*", F.inline(F.array(F.struct(*string_cols))))


def _needs_quotes(column: str) -> str:
    has_special_chars = " OR ".join(
        f"contains({column}, {char!r})" for char in ',"\r\n'
    )
    return f"{has_special_chars} OR ({column} NOT BETWEEN '!' AND '~' AND {column} RLIKE r'{_LEADING_SPACE_PATTERN}')"


def _format_field_sql(field: StructField) -> str:
    column = field.name
    match field.dataType:
        case DoubleType():
            return f"""CASE WHEN {column} IS NULL THEN NULL WHEN {column} = 0 THEN '0.00'
                WHEN {column} = rint({column}) AND abs({column}) < 1e15 THEN CAST({column} AS BIGINT) || '.00'
                ELSE format_string('%.2f', {column}) END"""
        case DateType() | IntegerType():
            return f"CAST({column} AS STRING)"
    return f"""CASE WHEN {_needs_quotes(column)} THEN '"' || replace({column}, '"', '""') || '"'
        ELSE {column} END"""


def format_flight_line() -> Column:
    """Format a typed flight as a CSV line, with nulls empty, two-decimal delays and flags, and quoting as needed."""
    fields_sql = ", ".join(
        f"coalesce({_format_field_sql(field)}, '')" for field in FLIGHT_SCHEMA
    )
    return F.expr(f"concat_ws(',', {fields_sql})")
