"""Unicode-aware text cleaning. Spark's built-in `trim` and `\\s` handle only ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    when,
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if there is no match.

    `regexp_extract` returns an empty string instead, and `try_cast` throws and catches an exception for each one.
    """
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def normalize_text(text: Column | str) -> Column:
    """Normalize to Unicode NFKD, remove combining marks and lowercase: `Feijão 1ª` becomes `feijao 1a`.

    Spark has no normalization function but bundles ICU, which is called for non-ASCII text.
    Spark allows such calls only in projections, so select the result before using it as a join key.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    unaccented = when(
        octet_length(text) > length(text), regexp_replace(decomposed, r"\p{M}+", "")
    )
    return lower(coalesce(unaccented, text))


def match_key(text: Column | str) -> Column:
    """Build a matching key that ignores differences in case, accents and spacing."""
    return normalize_text(collapse_whitespace(strip(text)))
