"""Round trips of the CSV load, the workbook decoder and the saved output."""

import datetime as dt
import io
import os
import tracemalloc
import zipfile

import pytest

from deedstar.schemas import RAW_COLUMNS
from deedstar.sources.saved_output import append_saved, read_saved

HEADER = ",".join(c.upper() for c in RAW_COLUMNS)


def _line(values):
    return ",".join(values)


def _xlsx(sheets):
    """A minimal workbook; ``sheets`` maps names to row lists of (kind, value) cells or None."""
    buf = io.BytesIO()
    shared = []
    with zipfile.ZipFile(buf, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        entries, rels = [], []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            entries.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(
                f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
            )
            xml_rows = []
            for r, cells in enumerate(rows, start=1):
                out = []
                for c, cell in enumerate(cells):
                    if cell is None:
                        continue
                    ref = f"{chr(65 + c)}{r}"
                    kind, value = cell
                    if kind == "s":
                        shared.append(value)
                        out.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    elif kind == "i":
                        out.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
                    elif kind == "d":
                        out.append(f'<c r="{ref}" s="1"><v>{value}</v></c>')
                    else:
                        out.append(f'<c r="{ref}"><v>{value}</v></c>')
                if out:
                    xml_rows.append(f'<row r="{r}">{"".join(out)}</row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {ns}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>")
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel}><sheets>{''.join(entries)}</sheets></workbook>")
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{"".join(rels)}</Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buf.getvalue()


def _sheet():
    # A borough sheet made up for the test: preamble, header with newlines, data, a blank row.
    preamble = [[("s", "Rolling sales")]] + [[] for _ in range(5)]
    header = [("s", f"COL\n  {i}") for i in range(21)]
    data = [("n", "4"), ("s", "AREA 7"), None] + [("i", "x")] * 16 + [("n", "950000"), ("d", "45356")]
    blank = []
    return preamble + [header, data, blank, data]


def test_saved_output_absent_empty_and_appended(spark, scratch):
    folder = os.path.join(scratch, "saved")
    assert read_saved(spark, folder).count() == 0
    rows = spark.createDataFrame([("1-1-1", None, "Missing Address"), ("1-1-2", "", "X"), ("1-1-3", "A, B", "Y")],
                                 "property_id string, property_address string, standardized_address string")
    append_saved(rows, folder)
    append_saved(rows.limit(1), folder)
    back = sorted(map(tuple, read_saved(spark, folder).collect()), key=str)
    assert back == sorted([("1-1-1", None, "Missing Address")] * 2 + [("1-1-2", "", "X"), ("1-1-3", "A, B", "Y")], key=str)


def test_catalog_table_and_typed_insert(spark, scratch):
    from deedstar.plans.warehouse import insert_into, materialize_table

    table = materialize_table(spark.createDataFrame([(1, "2024-01-01")], "k long, d string").selectExpr("k", "cast(d as date) d"), "mart_test", "dates")
    insert_into(spark.createDataFrame([("2", "2024-02-01")], "k string, d string"), "mart_test.dates")
    assert sorted(r.k for r in spark.table("mart_test.dates").collect()) == [1, 2]
    assert table.schema["d"].dataType.typeName() == "date"
