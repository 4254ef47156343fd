"""Column expressions for reading typed spreadsheet cells: `struct<kind, text, num, date>`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

from fieldpace.functions.text import regexp_extract_or_null, strip

# An unsigned number, followed only by an optional percent sign and one optional footnote: asterisks, a remark in
# parentheses, or digits and superscripts. Possessive quantifiers avoid backtracking, as notes can be long.
_NUMBER = r"(?<![0-9])([0-9]++(?:[.,][0-9]++)?+)"
_FOOTNOTE = r"\*++|\([^\n]*\)|[0-9⁰¹²³⁴⁵⁶⁷⁸⁹⁽⁾]++"
_ANNOTATED_NUMBER = rf"(?U){_NUMBER}\s*+%?\s*+(?:{_FOOTNOTE})?\z"
# A number with a trailing decimal separator, such as "5,": the only plain decimal that doesn't end in a digit.
_TRAILING_SEPARATOR_NUMBER = r"\A([+-]?[0-9]++)[.,]\z"


def get_cell_text(cell: Column) -> Column:
    """Return the value of a text cell, or null for other cell types."""
    return when(cell["kind"] == "str", cell["text"])


def get_cell_number(cell: Column) -> Column:
    """Return the value of a numeric or boolean cell, or null for other cell types."""
    return when(cell["kind"].isin("num", "bool"), cell["num"])


def get_cell_date(cell: Column) -> Column:
    """Return the value of a date cell, or null otherwise. Text and plain numbers are never coerced to dates."""
    return when(cell["kind"] == "date", cell["date"])


def parse_percentage(text: Column) -> Column:
    """Parse stripped text on a 0-100 scale into a fraction, or null if invalid: `0,5% **` becomes 0.005."""
    annotated_number = replace(
        regexp_extract_or_null(text, _ANNOTATED_NUMBER), lit(","), lit(".")
    )
    integer_part = regexp_extract_or_null(text, _TRAILING_SEPARATOR_NUMBER)
    return (
        coalesce(annotated_number.try_cast("double"), integer_part.try_cast("double"))
        / 100
    )


def fraction_of(cell: Column) -> Column:
    """Return the cell's value as a fraction. Numeric cells are already fractions and are not scaled or clamped."""
    return coalesce(get_cell_number(cell), parse_percentage(strip(get_cell_text(cell))))
