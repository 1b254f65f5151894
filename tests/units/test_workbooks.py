import io
import random
import zipfile

import pytest

from hoodreach.plans.intake import workbook_scan
from hoodreach.sources.workbooks import decode
from hoodreach.sources.xlsx import read_sheets
from tests.support.compare import assert_same_rows
from tests.support.samples import HEADER, LOOKUP, xlsx


@pytest.mark.parametrize("large_part_bytes", [0, 2**20])
def test_read_sheets_returns_displayed_cell_values(monkeypatch, large_part_bytes):
    monkeypatch.setattr("hoodreach.sources.xlsx._LARGE_PART_BYTES", large_part_bytes)
    shared_strings_xml = (
        '<si><t xml:space="preserve"> a &amp; b </t></si>'
        "<si><r><rPr><b/></rPr><t>東</t></r><r><t>京</t></r><rPh><t>とうきょう</t></rPh></si>"
        "<si><t/></si>"
    )
    sheet_xml = (
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"/></row>'
        '<row r="4"><c r="A4" t="s"><v>0</v></c><c r="C4" t="s"><v>1</v></c></row>'
        '<row><c><v>12.0</v></c><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>x_x000D_y_x005F_x0041_</v></c></row>'
        '<row r="9"><c r="AB9"><v>2.5E-1</v></c></row>'
    )
    first_sheet, second_sheet = read_sheets(
        xlsx(sheet_xml, shared=shared_strings_xml), [1, 2]
    )
    assert second_sheet is None
    assert first_sheet == [
        (4, [" a & b ", None, "東京"], [None, None, None]),
        (5, ["12", "TRUE", "x\ry_x0041_"], [12.0, None, None]),
        (9, [None] * 27 + ["0.25"], [None] * 27 + [0.25]),
    ]


def recompress(workbook, method):
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as source_zip, zipfile.ZipFile(
        buffer, "w"
    ) as target_zip:
        for entry in source_zip.infolist():
            target_zip.writestr(entry, source_zip.read(entry), method)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupted_workbooks_do_not_fail_job(spark, method):
    # Deliberately corrupted copies of a synthetic workbook.
    rng = random.Random(4)
    original = recompress(xlsx([HEADER, ["Elm", "Clinic", "1 Elm St"]], LOOKUP), method)
    corrupted = [
        original[:offset] + rng.randbytes(3) + original[offset + 3 :]
        for offset in range(0, len(original), 3)
    ]
    unreadable = [
        None,
        b"",
        b"Name,Type,Address",
        original[:-30],
        xlsx(),
        xlsx('<row><c t="s"><v>7</v></c></row>'),
    ]
    decoded = decode(
        spark.createDataFrame(enumerate(unreadable + corrupted), "id int, xlsx binary"),
        [1],
    ).collect()
    assert len(decoded) == len(unreadable + corrupted)
    assert all((row.problem is None) != (row.sheet_1 is None) for row in decoded)
    assert all(row.problem for row in decoded if row.id < len(unreadable))


def test_workbook_scan_reads_selected_sheet_from_directory(spark, tmp_path, caplog):
    agency_dir = tmp_path / "in" / "Maple Trust"
    agency_dir.mkdir(parents=True)
    (agency_dir / "list.XLSX").write_bytes(
        xlsx(LOOKUP, [["Places", *HEADER], [3, "Elm", "Clinic"], ["3", "Oak"]])
    )
    (agency_dir / "broken.xlsx").write_bytes(b"not a workbook")
    (agency_dir / "notes.txt").write_text("not looked at")
    scanned_df = workbook_scan(
        spark, str(tmp_path / "in"), tmp_path / "out", sheet=2, loose_files=True
    )
    expected = [
        (2, "Elm", "Clinic", None, None, 3.0),
        (3, "Oak", None, None, None, None),
    ]
    assert_same_rows(scanned_df.drop("workbook_id"), expected)
    unreadable_df = spark.read.parquet(str(tmp_path / "out" / "unreadable_workbooks"))
    assert_same_rows(
        unreadable_df.select("agency", "file_name"), [("Maple Trust", "broken.xlsx")]
    )
    assert "could not be read" in caplog.text


def test_sheet_numbers_are_one_based(spark):
    with pytest.raises(ValueError, match="counted from 1"):
        decode(spark.createDataFrame([], "xlsx binary"), [0])
