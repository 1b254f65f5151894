"""Parse cell values from XLSX bytes (ECMA-376). Runs on executors; all further processing uses DataFrames."""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import repeat
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# A non-blank row: row number, cell display text, and numeric cell values (None for non-numeric cells).
Row = tuple[int, list[str | None], list[float | None]]
SHEET_TYPE = "array<struct<source_row:int,cells:array<string>,numbers:array<double>>>"

# Exceptions the standard library raises for a corrupt or non-XLSX archive, or for invalid workbook XML.
_PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384
_LARGE_PART_BYTES = 2**22
_WORKBOOKS_PER_BATCH = 64


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of ``part``'s relationships, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[Element, str]]:
    """Yield each element called ``name`` with its namespace. Large parts are streamed, which is slower."""
    if archive.getinfo(part).file_size <= _LARGE_PART_BYTES:
        root = ElementTree.fromstring(archive.read(part))
        ns = root.tag.removesuffix(_local_name(root.tag))
        yield from zip(root.iter(ns + name), repeat(ns))
        return
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if _local_name(element.tag) == name:
                yield element, element.tag.removesuffix(name)
                element.clear()


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, which XLSX uses for characters that XML cannot hold."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse_rich_text(item: Element, ns: str) -> str:
    """Concatenate plain text and formatted runs, skipping phonetic guides, which are not shown in the cell."""
    runs = [run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r")]
    return _unescape(item.findtext(f"{ns}t", "") + "".join(runs))


def _parse_cell(cell: Element, ns: str, shared: list[str]) -> tuple[str, float | None]:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return (
            "".join([_parse_rich_text(item, ns) for item in cell.findall(f"{ns}is")]),
            None,
        )
    value = cell.findtext(f"{ns}v")
    if not value:
        return "", None
    if cell_type == "s":
        return shared[int(value)], None
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE", None
    if cell_type == "n":
        return f"{float(value):.15G}", float(value)
    return _unescape(value), None


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _rows(archive: zipfile.ZipFile, part: str, shared: list[str]) -> list[Row]:
    rows, row_no = [], 0
    for row, ns in _iter_elements(archive, part, "row"):
        row_no, column, cells_by_column = int(row.get("r", row_no + 1)), 0, {}
        for cell in row.findall(f"{ns}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            content = _parse_cell(cell, ns, shared)
            if content[0]:
                cells_by_column[column] = content
        if cells_by_column:
            if not (
                0 < row_no <= _LAST_ROW and 0 < max(cells_by_column) <= _LAST_COLUMN
            ):
                raise ValueError(f"row {row_no} has cells outside the sheet")
            texts, numbers = zip(
                *[
                    cells_by_column.get(column, (None, None))
                    for column in range(1, max(cells_by_column) + 1)
                ]
            )
            rows.append((row_no, list(texts), list(numbers)))
    return sorted(rows, key=lambda row: row[0])


def read_sheets(data: bytes, sheet_numbers: Sequence[int]) -> list[list[Row] | None]:
    """The rows of the given sheets, counted from 1 in tab order; None for a sheet that is not there."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        part_paths = _read_relationships(archive, workbook_path)
        sheet_paths = [
            part_paths[
                {_local_name(name): value for name, value in sheet.items()}["id"]
            ]
            for sheet, _ in _iter_elements(archive, workbook_path, "sheet")
        ]
        if not sheet_paths:
            raise ValueError("the file has no sheets")
        strings_path = part_paths.get("sharedStrings", "xl/sharedStrings.xml")
        items = (
            _iter_elements(archive, strings_path, "si")
            if strings_path in archive.namelist()
            else ()
        )
        shared = [_parse_rich_text(item, ns) for item, ns in items]
        return [
            (
                _rows(archive, sheet_paths[sheet_no - 1], shared)
                if sheet_no <= len(sheet_paths)
                else None
            )
            for sheet_no in sheet_numbers
        ]


def _try_read_sheets(data: bytes | None, sheet_numbers: Sequence[int]) -> list:
    try:
        return [None, *read_sheets(data or b"", sheet_numbers)]
    except _PARSE_ERRORS as error:
        return [
            f"{type(error).__name__}: {error}" if data else "the file is empty",
            *[None] * len(sheet_numbers),
        ]


def decode_batches(
    batches: Iterator[pa.RecordBatch], sheet_numbers: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``xlsx`` column with ``problem`` and one ``sheet_<n>`` column per requested sheet."""
    row_type = pa.struct(
        [
            ("source_row", pa.int32()),
            ("cells", pa.list_(pa.string())),
            ("numbers", pa.list_(pa.float64())),
        ]
    )
    for batch in batches:
        for start in range(0, batch.num_rows, _WORKBOOKS_PER_BATCH):
            chunk = batch.slice(start, _WORKBOOKS_PER_BATCH)
            errors, *sheets = zip(
                *(
                    _try_read_sheets(data.as_py(), sheet_numbers)
                    for data in chunk["xlsx"]
                )
            )
            decoded = chunk.drop_columns("xlsx").append_column(
                "problem", pa.array(errors, pa.string())
            )
            for sheet_no, rows in zip(sheet_numbers, sheets):
                decoded = decoded.append_column(
                    f"sheet_{sheet_no}", pa.array(rows, pa.list_(row_type))
                )
            yield decoded
