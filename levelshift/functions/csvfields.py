"""CSV text handled as Spark column expressions (no Python per row).

A line is split at commas outside double quotes; a field wrapped in quotes loses
them and a doubled quote inside becomes one.  Typed readers bind fields by
position and turn anything that does not parse into NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field after its comma: a quoted stretch, whose commas do not count, or any other characters.
# It is read from left to right and never goes back, so long fields cost no stack.
FIELD = r',((?:"[^"]*+(?:""[^"]*+)*+"|[^,])*+)'
INT_TEXT = "^[+-]?[0-9]+$"
DATE_TEXT = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DECIMAL_TEXT = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip_cr(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """array<string> of the raw fields of one CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2 ** 31 - 1), '"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field(fields: Column, i: int) -> Column:
    """Field i (0-based), unquoted; NULL when missing or empty."""
    v = unquote(F.get(fields, i))
    return F.when(v != "", v)


def parse_int(text: Column) -> Column:
    """Optional sign and digits within the int range, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """yyyy-M-d naming a real date, else NULL."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def parse_float(text: Column) -> Column:
    """The nearest single-precision value to a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("float"))
