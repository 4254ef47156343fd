"""Builders for synthetic workbooks, archives and file trees, plus a naive reference reader for the sample workbooks."""

import io
import re
import zipfile
from datetime import date, timedelta
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Cell styles in generated workbooks, by index: general, built-in date, built-in time, then these custom formats.
CUSTOM_FORMATS = ["[$-416]d\\-mmm;@", "[Red]0.0%&quot; da meta&quot;", "0.0\\d"]


def make_zip(
    members: dict[str, str | bytes] | list[tuple[str, bytes]],
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in dict(members).items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _make_relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="rId{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{elements}</Relationships>'


def package(
    *sheets: str, strings: str = "", active: int = 0, from_1904: bool = False
) -> bytes:
    """Build an XLSX package from the inner XML of its worksheets and shared strings table."""
    sheets_xml = "".join(
        f'<sheet name="s{n}" r:id="rId{n}"/>' for n in range(len(sheets))
    )
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode="{code}"/>'
        for n, code in enumerate(CUSTOM_FORMATS, 164)
    )
    styles_xml = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, 20, 164, 165, 166))
    sheet_rels = [("worksheet", f"/xl/tabs/{n}.xml") for n in range(len(sheets))]
    return make_zip(
        {
            "_rels/.rels": _make_relationships_xml(("officeDocument", "xl/book.xml")),
            "xl/book.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/book.xml.rels": _make_relationships_xml(
                *sheet_rels, ("styles", "styles.xml"), ("sharedStrings", "strings.xml")
            ),
            "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
            "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        }
        | {
            f"xl/tabs/{n}.xml": f'<worksheet xmlns="{SPREADSHEET_NS}">{xml}</worksheet>'
            for n, xml in enumerate(sheets)
        }
    )


def make_sheet_xml(rows: list[list], last_column: str = "F") -> str:
    """Build the inner XML of a worksheet whose rows start at column B."""

    def make_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    body = "".join(
        f'<row r="{row_idx}">'
        + "".join(
            make_cell_xml(f"{column}{row_idx}", value)
            for column, value in zip("BCDEFGH", values)
        )
        + "</row>"
        for row_idx, values in enumerate(rows, 1)
    )
    return (
        f'<dimension ref="A1:{last_column}{len(rows)}"/><sheetData>{body}</sheetData>'
    )


def make_workbook(rows: list[list], last_column: str = "F") -> bytes:
    return package(make_sheet_xml(rows, last_column))


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def naive_cells(content: bytes) -> list[dict] | None:
    """Return a sample workbook's cells, or None if it is unreadable. Assumes the samples' part names and styles."""

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_column_index(address: str) -> int:
        return sum(
            26**power * (ord(letter) - 64)
            for power, letter in enumerate(re.findall("[A-Z]", address)[::-1])
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))

        def read_elements(part: str, tag: str) -> list:
            return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
                tag
            )

        active_tab = read_elements("workbook.xml", "sheet")[
            int(
                read_elements("workbook.xml", "workbookView")[0].getAttribute(
                    "activeTab"
                )
                or 0
            )
        ]
        targets = {
            relationship.getAttribute("Id"): relationship.getAttribute("Target")
            for relationship in read_elements("_rels/workbook.xml.rels", "Relationship")
        }
        [sheet] = read_elements(targets[active_tab.getAttribute("r:id")], "worksheet")
        shared_strings = (
            read_elements("sharedStrings.xml", "si")
            if "sharedStrings.xml" in targets.values()
            else []
        )
    except (zipfile.BadZipFile, LookupError, ExpatError):
        return None

    uses_1904_epoch = (
        read_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    declared_widths = [
        parse_column_index(element.getAttribute("ref").split(":")[-1])
        for element in sheet.getElementsByTagName("dimension")
    ]
    cells = []
    for element in filter(
        lambda element: element.hasChildNodes(), sheet.getElementsByTagName("c")
    ):
        cell_type, value, address = (
            element.getAttribute("t"),
            get_text(element, "v"),
            element.getAttribute("r"),
        )
        if cell_type in ("s", "inlineStr"):
            typed_cell = {
                "kind": "str",
                "text": get_text(
                    shared_strings[int(value)] if cell_type == "s" else element, "t"
                ),
            }
        elif cell_type in ("str", "e"):
            typed_cell = {"kind": "str", "text": value}
        elif cell_type == "b" or int(element.getAttribute("s") or 0) < 4:
            typed_cell = {
                "kind": "bool" if cell_type == "b" else "num",
                "num": float(value),
            }
        elif float(value) < 1:
            typed_cell = {"kind": "other"}
        else:
            typed_cell = {
                "kind": "date",
                "date": (date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30))
                + timedelta(float(value)),
            }
        position = {
            "row_idx": int(re.sub("[A-Z]", "", address)),
            "col_idx": parse_column_index(address),
        }
        cells.append(
            {"declared_cols": max(declared_widths, default=None), "cell": typed_cell}
            | position
        )
    return cells
