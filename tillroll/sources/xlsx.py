"""Parse an Office Open XML workbook into flat entries, which Spark then joins into sheets.

A workbook is a non-splittable zip file, but its sheets and shared strings are streamed rather than
loaded into memory.
"""

import io
import math
import posixpath
import re
import zlib
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from string import digits
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# Exceptions that reading a corrupt workbook can raise.
_READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Built-in number formats that display a date or a time of day, respectively.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
_TIME_FORMAT_IDS = {18, 19, 20, 21, 22, 45, 46, 47}

ENTRY_KINDS = ("sheet", "string", "cell", "fault")
ENTRY_SCHEMA = (
    "kind string, text string, sheet_no int, row_no bigint, column_no int, string_no bigint,"
    " shows_day boolean, shows_time boolean, is_1904 boolean"
)


class WorkbookEntry(NamedTuple):
    """A sheet name, a shared string, a cell with its text or ``string_no``, or a parse error."""

    kind: str
    text: str | None = None
    sheet_no: int | None = None
    row_no: int | None = None
    column_no: int | None = None
    string_no: int | None = None
    shows_day: bool = False
    shows_time: bool = False
    is_1904: bool = False


def parse_workbook(content: bytes | None) -> Iterator[WorkbookEntry]:
    """Yield a workbook's entries, ending with a ``fault`` entry if the workbook is corrupt."""
    try:
        with ZipFile(io.BytesIO(content or b"")) as archive:
            yield from _iter_entries(archive)
    except _READ_ERRORS as error:
        yield WorkbookEntry("fault", f"{type(error).__name__}: {error}")


def _iter_entries(archive: ZipFile) -> Iterator[WorkbookEntry]:
    package_parts = (
        dict(_read_relationships(archive, "").values())
        if "_rels/.rels" in archive.namelist()
        else {}
    )
    workbook_path = package_parts.get("officeDocument", "xl/workbook.xml")
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    rels = _read_relationships(archive, workbook_path)
    parts = dict(rels.values())
    styles = _parse_styles(
        archive.read(parts["styles"]) if "styles" in parts else b"<none/>"
    )
    is_1904 = any(setting.get("date1904") in ("1", "true") for setting in workbook)

    if "sharedStrings" in parts:
        for string_no, item in enumerate(
            _iter_elements(archive, parts["sharedStrings"], "si")
        ):
            yield WorkbookEntry("string", _extract_rich_text(item), string_no=string_no)
    if not (sheets := workbook.findall("{*}sheets/{*}sheet")):
        raise ValueError("the workbook lists no sheet")
    for sheet_no, sheet in enumerate(sheets, 1):
        yield WorkbookEntry("sheet", _unescape(sheet.get("name", "")), sheet_no)
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        row_no = 0
        for row in _iter_elements(archive, rels[rel_id][1], "row"):
            row_no = max(_parse_index(row.get("r", "0")), row_no + 1)
            column_no = 0
            for cell in _find_children(row, "c"):
                column_no = (
                    _column_number(cell.get("r", "").rstrip(digits)) or column_no + 1
                )
                if value := _parse_cell_value(cell, styles):
                    position = {
                        "sheet_no": sheet_no,
                        "row_no": row_no,
                        "column_no": column_no,
                    }
                    yield WorkbookEntry("cell", is_1904=is_1904, **position, **value)


def _parse_cell_value(cell: Element, styles: list[dict]) -> dict:
    cell_type = cell.get("t", "n")
    value_elements = _find_children(cell, "v")
    value = value_elements[0].text if value_elements else None
    style = styles[_parse_index(cell.get("s", "0"))]
    if cell_type == "inlineStr":
        return {"text": "".join(map(_extract_rich_text, _find_children(cell, "is")))}
    if not value:
        return {}
    if cell_type == "s":
        return {"string_no": _parse_index(value)}
    if cell_type == "n":
        return {"text": _format_decimal(value), **style}
    if cell_type == "b":
        return {"text": "TRUE" if value in ("1", "true") else "FALSE"}
    return {"text": _unescape(value) if cell_type == "str" else value}


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each relationship id of ``part`` to its type and target path."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.get("Type", "")),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _parse_styles(xml: bytes) -> list[dict]:
    """Return flags for whether each cell style's number format displays a date and a time."""
    stylesheet = ElementTree.fromstring(xml)
    custom_flags = {}
    for entry in stylesheet.findall("{*}numFmts/{*}numFmt"):
        letters = set(
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", entry.attrib["formatCode"]).lower()
        )
        custom_flags[int(entry.attrib["numFmtId"])] = bool(letters & {*"yd"}), bool(
            letters & {*"hs"}
        )
    fmt_ids = [
        int(style.get("numFmtId", 0))
        for style in stylesheet.findall("{*}cellXfs/{*}xf")
    ] or [0]
    flags = (
        custom_flags.get(
            fmt_id, (fmt_id in _DATE_FORMAT_IDS, fmt_id in _TIME_FORMAT_IDS)
        )
        for fmt_id in fmt_ids
    )
    return [
        {"shows_day": has_date, "shows_time": has_time} for has_date, has_time in flags
    ]


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _find_children(element: Element, tag: str) -> list[Element]:
    """Find children with ``tag`` in any namespace. A wildcard path search is too slow per cell."""
    return [child for child in element if _local_name(child.tag) == tag]


@lru_cache(maxsize=256)
def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


@lru_cache(maxsize=4096)
def _format_decimal(value: str) -> str:
    """Format a number with the fewest digits that round-trip as a double, without an exponent."""
    if "_" in value or not math.isfinite(number := float(value)):
        raise ValueError(f"unreadable number {value!r}")
    return format(Decimal(repr(number + 0.0)).normalize(), "f")


def _extract_rich_text(item: Element) -> str:
    runs = [
        run
        for parent in (item, *_find_children(item, "r"))
        for run in _find_children(parent, "t")
    ]
    return _unescape("".join(run.text or "" for run in runs))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _parse_index(text: str) -> int:
    if not 0 <= (index := int(text)) < 2**32:
        raise ValueError(f"no such index: {text}")
    return index


@lru_cache(maxsize=4096)
def _column_number(address: str) -> int:
    letters = re.match("[A-Z]{0,3}", address)[0]
    return sum(
        (ord(letter) - ord("A") + 1) * 26**i
        for i, letter in enumerate(reversed(letters))
    )
