"""Listing release files of any layout, and files that are delivered again."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from hearth.sources.raw import LISTING_COLUMNS, read_listing_releases

NAMES = [n for n, _ in LISTING_COLUMNS]
SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                       T.StructField("month_date_yyyymm", T.StringType()), T.StructField("postal_code", T.StringType()),
                       T.StructField("median_listing_price", T.DoubleType()),
                       T.StructField("active_listing_count", T.DoubleType()),
                       T.StructField("pending_listing_count", T.DoubleType())])


def put(folder, name, header, rows, last="the end, of the file"):
    lines = [",".join(header), *(",".join(str(row.get(c, "")) for c in header) for row in rows)]
    (folder / name).write_text("\n".join([*lines, f'"{last}"']) + "\n", encoding="utf-8")


def test_files_of_any_layout_load_together(spark, tmp_path):
    rows = [{"month_date_yyyymm": "202001", "postal_code": "00501", "median_listing_price": 100.5, "pending_ratio": "NA"},
            {"month_date_yyyymm": "202002", "postal_code": "x y", "quality_flag": 1, "added": "more"}]
    put(tmp_path, "a.csv", [n for n in NAMES if n != "pending_ratio"], rows)
    # The last line's sentence falls into a number column here.
    put(tmp_path, "b.csv", NAMES[::-1], rows)
    put(tmp_path, "c.csv", ["added", *[f"extra{k}" for k in range(60)], *NAMES[::-1]], rows)
    put(tmp_path, "d.csv", ["month_date_yyyymm"], [])
    loaded, layouts = read_listing_releases(spark, str(tmp_path / "*.csv"))
    got = sorted((r.source_file, r.line_no, r.month_date_yyyymm, r.postal_code, r.median_listing_price,
                  r.pending_ratio, r.quality_flag) for r in loaded.collect())
    assert got == [(f, *row) for f in ("a.csv", "b.csv", "c.csv") for row in (
        (1, "202001", "00501", 100.5, None, None), (2, "202002", "x y", None, None, 1.0))]
    report = {r.source_file: (r.missing, r.unknown) for r in layouts.collect()}
    assert report == {"a.csv": (["pending_ratio"], []), "b.csv": ([], []),
                      "c.csv": ([], ["added", *[f"extra{k}" for k in range(60)]]), "d.csv": (NAMES[1:], [])}
