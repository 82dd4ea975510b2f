"""Per-file parser for workbook ingestion: extracts raw cell values from the first sheet of an xlsx file."""

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that reading a corrupt, encrypted or non-xlsx file can raise.
XLSX_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class Number(str):
    """The raw text of a numeric cell, which may contain an exponent or redundant zeros."""


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its cell values keyed by column number, skipping empty and error cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        part_paths = _read_relationships(archive, workbook_path)
        first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        rel_id = {
            name.rpartition("}")[2]: value for name, value in first_sheet.items()
        }["id"]
        strings = []
        if "sharedStrings" in part_paths:
            strings = [
                _parse_rich_text(item)
                for item in _iter_elements(archive, part_paths["sharedStrings"], "si")
            ]
        row_no = 0
        for row in _iter_elements(archive, part_paths[rel_id], "row"):
            row_no = int(row.get("r", row_no + 1))
            yield row_no, _parse_row_cells(row, strings)


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Map the id and type of each relationship of ``part_path`` to its target path in the archive."""
    folder, name = posixpath.split(part_path)
    members = set(archive.namelist())
    part_paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        if target in members:
            part_paths[rel.attrib["Id"]] = part_paths[
                posixpath.basename(rel.attrib["Type"])
            ] = target
    return part_paths


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    """Stream the XML elements named ``tag`` without keeping their content in memory."""
    suffix = "}" + tag
    with archive.open(part_path) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_row_cells(row: Element, shared_strings: list[str]) -> dict[int, str]:
    namespace = row.tag.removesuffix("row")
    cells = {}
    column = 0
    for cell in row.findall(namespace + "c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        if value := _parse_cell_value(cell, namespace, shared_strings):
            cells[column] = value
    return cells


def _parse_cell_value(cell: Element, namespace: str, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "FALSE" if raw_value == "0" else "TRUE"
    return Number(raw_value) if cell_type == "n" else raw_value


def _parse_rich_text(item: Element) -> str:
    """Concatenate a string's rich text runs, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += _parse_rich_text(child)
    return text


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip(string.digits):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
