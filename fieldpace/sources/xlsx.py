"""Minimal SpreadsheetML (ECMA-376) reader that extracts the stored cell values of the active sheet."""

import posixpath
import re
import sys
from collections.abc import Callable, Generator, Iterable, Iterator
from itertools import islice
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

from fieldpace.sources.packages import ZipPackage, UnreadableFileError

# Row buffer limit. Larger sheets are read in two passes: one to validate and one to stream the rows.
HELD_ROWS = 20_000
# Memory budget for shared strings. Strings beyond it are referenced by index and streamed like rows.
HELD_STRING_BYTES = 16 << 20
# Per-task cache limits: the number of parts of each kind, and the size of a single part.
_MAX_CACHED_PARTS = 64
_MAX_CACHED_BYTES = 1 << 18
# Row numbers are stored as 32-bit integers.
_VALID_ROW_NUMBERS = range(1, 2**31)

# IDs of the built-in date and time formats.
_BUILTIN_DATE_FORMATS = frozenset(map(str, [*range(14, 23), *range(45, 48)]))
# Literal sections of a format code: quoted, bracketed or escaped.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)
_LAST_COLUMN = re.compile(r"\b([A-Za-z]{1,3})\$?[0-9]*$")
_SINGLE_LETTER_COLUMNS = {
    letter: number for number, letter in enumerate(ascii_uppercase, 1)
}


class Sheet(NamedTuple):
    """A sheet's `(row_number, values)` pairs in file order. Row numbers may repeat unless `in_order` is true.

    Each value is `(column, stored_as, text, number)`, where `stored_as` is `str`, `bool`, `num`, `serial` (a number
    with a date format), `iso` (an ISO 8601 date string) or `shared` (an index into `other_strings`).
    `other_strings` is None unless the workbook's shared strings exceed the memory budget.
    """

    declared_cols: int | None
    from_1904: bool
    in_order: bool
    rows: Iterable[tuple[int, list[tuple]]]
    other_strings: Iterator[tuple[int, str]] | None


def read_active_sheet(source: BinaryIO) -> Sheet:
    """Validate the whole file, then return its active sheet. Sheets with more than `HELD_ROWS` rows are streamed."""
    package = ZipPackage(source)
    try:
        workbook_part = _get_related_parts(package, "")["officeDocument"]
        ns, sheet_id, from_1904 = _parse_workbook_settings(package.read(workbook_part))
        parts = _get_related_parts(package, workbook_part)
        strings = _SharedStrings(
            package, parts.get("sharedStrings"), ns, HELD_STRING_BYTES
        )
        date_styles = (
            _parse_date_styles(package.read(parts["styles"]), ns)
            if "styles" in parts
            else set()
        )
        reader = _SheetReader(package, parts[sheet_id], ns, strings, date_styles)
        in_order, rows = reader.checked_rows()
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        package.verify()
        raise UnreadableFileError("bad_workbook", repr(error)) from error
    package.verify()
    return Sheet(reader.declared_cols, from_1904, in_order, rows, strings.others())


def _memoize_parser(parse: Callable) -> Callable:
    """Cache parse results by XML content.

    Workbooks from the same program or template have identical relationships, settings and styles.
    Unlike `lru_cache`, this can be serialized to executors that don't have the package installed.
    """
    cache = {}

    def wrapper(xml: bytes, *args: str):
        if len(xml) > _MAX_CACHED_BYTES:
            return parse(xml, *args)
        if (result := cache.get(key := (xml, *args))) is None:
            if len(cache) >= _MAX_CACHED_PARTS:
                cache.clear()
            result = cache[key] = parse(*key)
        return result

    return wrapper


@_memoize_parser
def _parse_workbook_settings(xml: bytes) -> tuple[str, str, bool]:
    """Return the XML namespace, the active sheet's relationship ID and whether the 1904 date system is used."""
    workbook = ElementTree.fromstring(xml)
    ns = workbook.tag.removesuffix("workbook")
    view = workbook.find(f"{ns}bookViews/{ns}workbookView")
    settings = workbook.find(f"{ns}workbookPr")
    sheets = dict(enumerate(workbook.iterfind(f"{ns}sheets/{ns}sheet")))
    active_sheet = sheets[0 if view is None else int(view.get("activeTab", 0))]
    [sheet_id] = [value for name, value in active_sheet.items() if name.endswith("}id")]
    return (
        ns,
        sheet_id,
        settings is not None and settings.get("date1904") in ("1", "true"),
    )


@_memoize_parser
def _parse_relationships(xml: bytes, folder: str) -> list[tuple[str, dict[str, str]]]:
    """Return the target part and attributes of each relationship."""
    rels = (rel.attrib for rel in ElementTree.fromstring(xml))
    return [
        (posixpath.normpath(posixpath.join(folder, rel["Target"])).lstrip("/"), rel)
        for rel in rels
    ]


def _get_related_parts(package: ZipPackage, part: str) -> dict[str, str]:
    """Return the existing parts that `part` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    related = {}
    for target, rel in _parse_relationships(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels")), folder
    ):
        if target in package.by_name:
            related[rel["Id"]] = related[rel["Type"].rpartition("/")[2]] = target
    return related


def _iter_elements(
    package: ZipPackage, part: str, parents: str, tag: str
) -> Generator[ElementTree.Element, None, ElementTree.Element]:
    """Yield the children of `parents` that match `tag`, then return the remaining document.

    Parsing is incremental, and completed children are removed from the tree. The entire XML must be well-formed.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    for chunk in package.chunks(package.by_name[part]):
        for parent in document.findall(parents):
            yield from (element for element in parent[:-1] if element.tag == tag)
            del parent[:-1]
        parser.feed(chunk)
    parser.close()
    for parent in document.findall(parents):
        yield from parent.findall(tag)
    return document


def _join_text_runs(item: ElementTree.Element, ns: str) -> str:
    if len(item) == 1 and (child := item[0]).tag == f"{ns}t":
        return child.text or ""
    return "".join(
        [part.findtext(f"{ns}t", "") for part in (item, *item.findall(f"{ns}r"))]
    )


@_memoize_parser
def _parse_date_styles(xml: bytes, ns: str) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    styles = ElementTree.fromstring(xml)
    is_date_format = dict.fromkeys(_BUILTIN_DATE_FORMATS, True)
    for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
        first_section = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).partition(";")[0]
        is_date_format[custom_format.get("numFmtId")] = bool(
            _DATE_LETTERS.search(first_section)
        )
    cell_styles = enumerate(styles.iterfind(f"{ns}cellXfs/{ns}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _column_number(letters: str) -> int:
    if not (letters.isascii() and letters.isalpha() and len(letters) <= 3):
        raise ValueError(f"no such column: {letters!r}")
    return sum(
        (ord(letter) - 64) * 26**power
        for power, letter in enumerate(reversed(letters.upper()))
    )


class _SharedStrings:
    """A workbook's shared string table. Validates every entry and caches the first `max_cache_bytes` of strings."""

    def __init__(
        self, package: ZipPackage, part: str | None, ns: str, max_cache_bytes: int
    ):
        self.package = package
        self.part = part
        self.ns = ns
        self.held, self.count = [], 0
        for text in self._texts():
            self.count += 1
            if (max_cache_bytes := max_cache_bytes - sys.getsizeof(text)) >= 0:
                self.held.append(text)

    def value(self, column: int, number: int) -> tuple:
        """Return the cell value for shared string index `number`: the text if cached, otherwise a reference."""
        if 0 <= number < len(self.held):
            return column, "str", self.held[number], None
        if not 0 <= number < self.count:
            raise KeyError(number)
        return column, "shared", None, number

    def others(self) -> Iterator[tuple[int, str]] | None:
        """Re-read the uncached strings as `(index, text)` pairs, or return None if all are cached."""
        return (
            islice(enumerate(self._texts()), len(self.held), None)
            if len(self.held) < self.count
            else None
        )

    def _texts(self) -> Iterator[str]:
        items = (
            _iter_elements(self.package, self.part, "*", f"{self.ns}si")
            if self.part
            else ()
        )
        return (_join_text_runs(item, self.ns) for item in items)


class _SheetReader:
    """Row reader for a single sheet. `declared_cols` is only available after the rows have been read."""

    def __init__(
        self,
        package: ZipPackage,
        part: str,
        ns: str,
        strings: _SharedStrings,
        date_styles: set[str],
    ):
        self.package = package
        self.part = part
        self.ns = ns
        self.strings = strings
        self.date_styles = date_styles
        self.declared_cols = None

    def checked_rows(self) -> tuple[bool, Iterable[tuple[int, list[tuple]]]]:
        """Validate all rows and return `(in_order, rows)`, where `in_order` means row numbers strictly increase."""
        buffer, prev_row_number, in_order = [], 0, True
        for row in self._rows():
            in_order = in_order and row[0] > prev_row_number
            prev_row_number = row[0]
            if len(buffer) <= HELD_ROWS:
                buffer.append(row)
        return in_order, buffer if len(buffer) <= HELD_ROWS else self._rows()

    def _row_elements(self) -> Iterator[ElementTree.Element]:
        document = yield from _iter_elements(
            self.package, self.part, f"*/{self.ns}sheetData", f"{self.ns}row"
        )
        for dimension in document.iterfind(f"*/{self.ns}dimension"):
            match = _LAST_COLUMN.search(dimension.get("ref", ""))
            self.declared_cols = match and _column_number(match[1])

    def _rows(self) -> Iterator[tuple[int, list[tuple]]]:
        row_number = 0
        for element in self._row_elements():
            row_number = int(element.get("r", row_number + 1))
            if row_number not in _VALID_ROW_NUMBERS:
                raise ValueError(f"no such row: {row_number}")
            if values := self._values(element):
                yield row_number, values

    def _values(self, row: ElementTree.Element) -> list[tuple]:
        ns, column, values = self.ns, 0, []
        value_tag = f"{ns}v"
        for cell in row.findall(f"{ns}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            column = _SINGLE_LETTER_COLUMNS.get(letters) or (
                _column_number(letters) if letters else column + 1
            )
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if (
                cell_type == "inlineStr"
                and (inline := cell.find(f"{ns}is")) is not None
            ):
                values.append((column, "str", _join_text_runs(inline, ns), None))
            elif not raw_value:
                continue
            elif cell_type == "n":
                stored_as = (
                    "serial" if cell.get("s", "0") in self.date_styles else "num"
                )
                values.append((column, stored_as, None, float(raw_value)))
            elif cell_type == "s":
                values.append(self.strings.value(column, int(raw_value)))
            elif cell_type == "b":
                values.append((column, "bool", None, float(raw_value in ("1", "true"))))
            else:
                values.append(
                    (column, "iso" if cell_type == "d" else "str", raw_value, None)
                )
        return values
