"""Raw-file readers on small files written by the tests: every value is known,
and the files carry the awkward cases (reordered headers, quotes, line breaks,
missing-value tokens, gzip, ZIP members, spreadsheet cell kinds)."""

from __future__ import annotations

import gzip
import os
import tempfile
import zipfile

import pytest

from hearth.sources.archives import read_xlsx, read_zipped_delimited

# File contents in these tests (zips, names, prices) are made up for the test.
COLUMNS = [("zip", "bigint"), ("name", "string"), ("price", "double")]


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.select("zip", "name", "price", "src_row").collect())


def _zip(folder: str, name: str, members: dict[str, str]) -> str:
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for member, text in members.items():
            zf.writestr(member, text)
    return path


def test_zip_members_with_and_without_header(spark):
    folder = tempfile.mkdtemp(prefix="readers-")
    _zip(folder, "one.zip", {"one.csv": 'name,price,zip\n"a, b",1,11\nc,,12\n'})
    _zip(folder, "two.zip", {"two.csv": "zip,name,price\n13,d,NaN\n"})
    df = read_zipped_delimited(spark, f"{folder}/*.zip", COLUMNS)
    assert _rows(df) == [(11, "a, b", 1.0, 1), (12, "c", None, 2), (13, "d", None, 1)]
    plain = tempfile.mkdtemp(prefix="readers-")
    _zip(plain, "codes.zip", {"codes.txt": "21\tq\t3\n22\tr\t4\n"})
    headerless = read_zipped_delimited(spark, f"{plain}/codes.zip", COLUMNS, sep="\t",
                                       header=False)
    assert _rows(headerless) == [(21, "q", 3.0, 1), (22, "r", 4.0, 2)]


def test_zip_with_two_members_fails(spark):
    folder = tempfile.mkdtemp(prefix="readers-")
    _zip(folder, "bad.zip", {"a.csv": "zip\n1\n", "b.csv": "zip\n2\n"})
    with pytest.raises(Exception, match="expected one member"):
        read_zipped_delimited(spark, f"{folder}/bad.zip", COLUMNS).collect()


def _xlsx(path: str, sheet_rows: str, shared: list[str]) -> None:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook {ns} {rel_ns}><sheets>'
                    f'<sheet name="First" sheetId="1" r:id="rId7"/>'
                    f'<sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    'relationships"><Relationship Id="rId8" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId7" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        zf.writestr("xl/worksheets/sheet2.xml",
                    f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        zf.writestr("xl/worksheets/sheet1.xml",
                    f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c></row>'
                    f"</sheetData></worksheet>")


def test_xlsx_first_sheet_cell_kinds(spark):
    folder = tempfile.mkdtemp(prefix="readers-")
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="C1" t="inlineStr"><is><t>price</t></is></c></row>'
        # A shared string, a number in float notation and a skipped cell (C2).
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>3.605E10</v></c></row>'
        # Rich-text runs, an integer-valued float and a decimal.
        '<row r="3"><c r="A3" t="inlineStr"><is><r><t>lo</t></r><r><t>op</t></r></is></c>'
        '<c r="B3"><v>501.0</v></c><c r="C3"><v>0.125</v></c></row>'
    )
    # Header order in the sheet differs from the declared order.
    _xlsx(os.path.join(folder, "book.xlsx"), rows, ["name", "zip", "alpha"])
    df = read_xlsx(spark, f"{folder}/*.xlsx", COLUMNS)
    assert _rows(df) == [(501, "loop", 0.125, 2), (36050000000, "alpha", None, 1)]


def test_raw_feeds_with_more_columns_than_declared(spark):
    from hearth.sources.raw import read_raw_feed

    folder = tempfile.mkdtemp(prefix="readers-")
    ids = "RegionID,SizeRank,RegionName,RegionType,StateName,State,City,Metro,CountyName"
    _write(folder, "vi.csv", ids + ",2020-01-31,2020-02-29\n"
           '7,1,501,zip,New York,NY,"Holtsville",,Suffolk County,100.5,\n')
    vi = read_raw_feed(spark, "value_index", f"{folder}/vi.csv")
    assert vi.columns[-2:] == ["m_2020_01_31", "m_2020_02_29"]
    row = vi.first()
    assert (row.RegionName, row.Metro, row.m_2020_01_31, row.m_2020_02_29) == \
        (501, None, 100.5, None)
    # A release file with every declared column, an undeclared one and a trailer line.
    from hearth.sources.raw import LISTING_COLUMNS

    names = [n for n, _ in LISTING_COLUMNS]
    header = names[:2] + ["extra"] + names[2:]
    first = {"month_date_yyyymm": "202001", "postal_code": "00501", "extra": "x",
             "zip_name": "\"holtsville, ny\"", "median_listing_price": "100"}
    trailer = {"month_date_yyyymm": "Total", "postal_code": "Total",
               "median_listing_price": "100"}
    _write(folder, "r.csv", "\n".join(",".join(row.get(h, "") for h in header)
                                      for row in ({h: h for h in header}, first, trailer)) + "\n")
    listings = read_raw_feed(spark, "listing_metrics", f"{folder}/r.csv")
    got = sorted((r.source_file, r.line_no, r.postal_code, r.median_listing_price)
                 for r in listings.collect())
    assert got == [("r.csv", 1, "00501", 100.0), ("r.csv", 2, "Total", 100.0)]


def test_value_index_has_the_months_of_all_files(spark, tmp_path):
    from hearth.sources.raw import read_raw_feed

    ids = "RegionID,SizeRank,RegionName,RegionType,StateName,State,City,Metro,CountyName"
    row = "{0},1,{0},zip,NY,NY,New York,Metro,County"
    for name, zip_code, months, values in (("a", 10001, "2022-01-31", "1.5"),
                                           ("b", 10002, "2022-02-28,2022-03-31", "2.5,3.5")):
        (tmp_path / f"{name}.csv").write_text(f"{ids},{months}\n{row.format(zip_code)},{values}\n")
    got = read_raw_feed(spark, "value_index", str(tmp_path))
    assert got.columns[9:] == ["m_2022_01_31", "m_2022_02_28", "m_2022_03_31"]
    assert {r.RegionName: tuple(r[9:]) for r in got.collect()} == {
        10001: (1.5, None, None), 10002: (None, 2.5, 3.5)}
