"""Extract links from HTML pages with regular expressions, entirely in the JVM.

Pages are scanned token by token from the start, so markup inside comments, scripts, styles and
attribute values is never mistaken for a link. Possessive quantifiers make Java's regex engine loop
instead of recursing, so long pages can't overflow the stack.
"""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from fieldpace.functions.text import strip

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_TAG_END = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT, _STYLE = (
    rf"<{name}(?=[\s/>]).*?(?:</{name}(?=[\s/>])[^>]*+>|\z)"
    for name in ("script", "style")
)
_MARKUP = rf"(?>{_COMMENT}|{_SCRIPT}|{_STYLE}|<[a-z][^\s/>]*+{_TAG_END}(?:>|\z)|<[/!?][^>]*+(?:>|\z))"

_HREF_PREFIX = rf"<a(?=[\s/])(?:(?![\s/]*+href[\s/>=]){_ATTRIBUTE})*+[\s/]*+href"
_LINK_TAG = rf"{_HREF_PREFIX}(?:\s*+=\s*+{_VALUE})?+{_TAG_END}>"
_LINK_CONTENT = rf"(?:[^<]++|(?!</?a[\s/>])(?:{_MARKUP}|<))*+"
_NEXT_LINK = (
    rf"(?is)\G(?:[^<]++|(?!{_LINK_TAG})(?:{_MARKUP}|<))*+({_LINK_TAG}{_LINK_CONTENT})"
)
_HREF = rf"""(?is)\A{_HREF_PREFIX}\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
# Split text with `regexp_extract_all`, because `split` recompiles its pattern for every value.
_NEXT_TEXT = rf"(?is)(?:{_MARKUP})++((?:[^<]++|(?!{_MARKUP})<)*+)"
_AMPERSAND_CHUNK = "(&[^&]*+|[^&]++)"

_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z0-9]++(?:;|(?!=)))"
# In text content (but not attributes), legacy entity names need no semicolon, even before a letter or digit.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
_ENTITY_IN_TEXT = rf"\A&({_LEGACY_ENTITY_NAMES})"
# HTML named entities. Spark map lookups are linear scans, so the common, low code points are sorted first.
_NAMED_ENTITIES = json.dumps(dict(sorted(html5.items(), key=lambda entity: entity[1])))
# HTML interprets numeric entities 128 to 159 as Windows-1252.
_CONTROL_CHARACTERS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252_CHARACTERS = "".join(
    unescape(f"&#{code_point};") for code_point in range(128, 160)
)


def extract_anchors(html: Column | str) -> Column:
    """Extract every `a` element with an href, in document order, as a struct of `source` and undecoded `raw_href`.

    An unclosed element ends where the next `a` element starts.
    """
    return transform(
        regexp_extract_all(html, lit(_NEXT_LINK)),
        lambda source: struct(
            source.alias("source"), regexp_extract(source, _HREF, 1).alias("raw_href")
        ),
    )


def extract_anchor_text(anchor: Column | str) -> Column:
    """Return the anchor's text nodes, each decoded and stripped, concatenated without a separator."""
    text_nodes = regexp_extract_all(anchor, lit(_NEXT_TEXT))
    return array_join(
        transform(text_nodes, lambda node: strip(decode_entities(node, in_text=True))),
        "",
    )


def decode_entities(text: Column, in_text: bool = False) -> Column:
    """Decode named and numeric entities, such as `&ccedil;` and `&#227;`, in a single pass.

    Unless `in_text` is set, a name without a semicolon is left unchanged before `=`, a letter or a digit, as in
    the query string `?a=1&copy=2`.
    """
    patterns = [_ENTITY, _ENTITY_IN_TEXT] if in_text else [_ENTITY]
    chunks = regexp_extract_all(text, lit(_AMPERSAND_CHUNK))
    decoded = transform(
        chunks,
        lambda chunk: coalesce(
            *(_decode_leading_entity(chunk, pattern) for pattern in patterns), chunk
        ),
    )
    return when(text.contains("&"), array_join(decoded, "")).otherwise(text)


def _decode_leading_entity(chunk: Column, pattern: str) -> Column:
    entity = regexp_extract(chunk, pattern, 1)
    named_character = try_element_at(
        from_json(lit(_NAMED_ENTITIES), "map<string,string>"), entity
    )
    character = when(entity.startswith("#"), _decode_numeric_entity(chunk)).when(
        entity != "", named_character
    )
    return concat(character, substr(chunk, length(entity) + 2))


def _decode_numeric_entity(chunk: Column) -> Column:
    decimal = regexp_extract(chunk, r"\A&#([0-9]++)", 1)
    hexadecimal = conv(
        regexp_extract(chunk, r"\A&#[xX]0*+([0-9a-fA-F]{1,7})", 1), 16, 10
    )
    code_point = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    encoded = unhex(lpad(F.hex(when(is_valid, code_point).otherwise(0xFFFD)), 8, "0"))
    return translate(
        decode(encoded, "UTF-32"), _CONTROL_CHARACTERS, _WINDOWS_1252_CHARACTERS
    )
