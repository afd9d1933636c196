"""Column expressions for parsing CSV lines and their loosely typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

PLAIN_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_FIELD = rf'\A"({_INSIDE_QUOTES})"?\z'


def unwrap_line(line: Column) -> Column:
    """Strip a leading byte-order mark, then surrounding whitespace, then all outer double quotes."""
    without_bom = when(
        line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))
    ).otherwise(line)
    return btrim(btrim(without_bom, lit(WHITE_SPACE)), lit('"'))


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields; only commas and double quotes are special.

    An unterminated quoted field extends to the end of the line. A field with text after its closing
    quote is left unchanged.
    """

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"')
        )
        return when(
            field.startswith('"') & field.rlike(_QUOTED_FIELD), unescaped
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(raw_fields, unquote_field)).otherwise(
        split(line, ",")
    )


def parse_decimal(text: Column) -> Column:
    """Parse an optionally signed plain decimal as a double. Units, exponents and words yield null."""
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse "true" or "false" (case-insensitive) as a boolean. Any other value yields null."""
    lowercase = lower(text)
    return when(lowercase == "false", False).when(lowercase == "true", True)
