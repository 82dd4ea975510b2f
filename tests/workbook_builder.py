"""Builds small xlsx files for the tests."""

import io
import zipfile
from collections.abc import Sequence
from string import ascii_uppercase
from typing import NamedTuple
from xml.sax.saxutils import escape

from tiercast.sources.schemas import EXPORT_NAMES

HEADER = list(EXPORT_NAMES.values())

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMNS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]


class RawCell(NamedTuple):
    """A cell defined by its type attribute and raw XML content."""

    kind: str
    content: str


def workbook(
    rows: Sequence[Sequence | None],
    inline: bool = False,
    addresses: bool = True,
    tail: str = "",
) -> bytes:
    """Build a workbook with ``rows`` in its first tab, stored as ``sheet2.xml``. None omits a row or cell."""
    shared_strings = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            text = f'<t xml:space="preserve">{escape(value)}</t>'
            shared_strings.append(f"<si>{text}</si>")
            value = (
                RawCell("inlineStr", f"<is>{text}</is>")
                if inline
                else RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
            )
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value}</v>")
        return f'<c {render_address(address)} t="{value.kind}">{value.content}</c>'

    def render_address(address: object) -> str:
        return f'r="{address}"' if addresses else ""

    sheet_xml = ""
    for row_no, row in enumerate(rows, start=1):
        if row is not None:
            cells = (
                render_cell(f"{_COLUMNS[i]}{row_no}", value)
                for i, value in enumerate(row)
                if value is not None
            )
            sheet_xml += f"<row {render_address(row_no)}>{''.join(cells)}</row>"
    tabs = '<sheet name="Orders" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    relationships = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    return build_zip(
        {
            "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
            "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": _links(
                [*relationships, ("sharedStrings", "sharedStrings.xml")]
            ),
            "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData/></worksheet>',
            "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_xml}{tail}</sheetData></worksheet>',
            **(
                {}
                if inline
                else {
                    "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>'
                }
            ),
        }
    )


def build_zip(members: dict[str, str]) -> bytes:
    """Build a ZIP archive from a mapping of file names to text content."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _links(targets: Sequence[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"
