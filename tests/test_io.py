import io
import os
import tempfile
import zipfile

from estatelake.sources.csv_files import read_raw_csv, write_csv
from estatelake.sources.workbooks import read_workbooks

ROWS = [("  padded  ", 'has "quotes", commas', "line1\nline2", None, "", "عربي")]
COLS = ["a", "b", "c", "d", "e", "f"]


def test_csv_round_trip_keeps_values(spark):
    path = tempfile.mkdtemp(prefix="estatelake-csv-") + "/out"
    write_csv(spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLS)), path, COLS, with_bom=True)
    with open(os.path.join(path, [f for f in os.listdir(path) if f.endswith(".csv")][0]), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_raw_csv(spark, path)
    assert back.columns == COLS
    assert [tuple(r) for r in back.collect()] == [("  padded  ", 'has "quotes", commas', "line1\nline2", None, None,
                                                   "عربي")]


def _xlsx(rows, shared):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    strings, cells_xml = [], []
    for r, vals in enumerate(rows, start=1):
        cs = []
        for c, v in enumerate(vals):
            if v is None:
                continue
            ref = chr(65 + c) + str(r)
            if shared:
                strings.append(v)
                cs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cs)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   '2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData>'
                   '</worksheet>')
        if shared:
            sis = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sis}</sst>")
    return buf.getvalue()


def test_workbooks_shared_and_inline(spark):
    folder = tempfile.mkdtemp(prefix="estatelake-xlsx-")
    header = ["title", "price"]
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(_xlsx([header, [" Villa ", "EGP 1"], ["Flat", None]], shared=True))
    with open(os.path.join(folder, "b.xlsx"), "wb") as fh:
        fh.write(_xlsx([header, ["Chalet", "2"]], shared=False))
    got = sorted((r["title"], r["price"]) for r in read_workbooks(spark, folder, header).collect())
    assert got == [(" Villa ", "EGP 1"), ("Chalet", "2"), ("Flat", None)]
