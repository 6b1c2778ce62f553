"""Files as they arrive and leave, marks, spikes and price limits.

All prices, reports and workbooks in these tests are made up for them."""

from __future__ import annotations

import datetime as dt
import io
import itertools
import zipfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.plans import forwards as fw
from gridlens.sources import ingest, workbooks
from gridlens.sources.tables import SCHEMAS

DAY = dt.date


def workbook(rows: list[list], shared: bool = False, second: bool = False) -> bytes:
    """An .xlsx file; numbers are cells with values, others text. ``second``
    adds another sheet whose file comes first in the archive."""
    texts, out = [], io.BytesIO()

    def cell(column, row, value):
        place = f'r="{"ABCDE"[column]}{row}"'
        if value is None:
            return ""
        if isinstance(value, (int, float)):
            return f"<c {place}><v>{value}</v></c>"
        if shared:
            texts.append(value)
            return f'<c {place} t="s"><v>{len(texts) - 1}</v></c>'
        return f'<c {place} t="inlineStr"><is><t>{value}</t></is></c>'

    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    body = "".join(f'<row r="{i}">{"".join(cell(c, i, v) for c, v in enumerate(r))}</row>' for i, r in enumerate(rows, 1))
    sheets = [("Report", "r7", "sheet9.xml")] + [("Notes", "r1", "sheet1.xml")] * second
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        if second:
            book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData/></worksheet>")
        book.writestr("xl/worksheets/sheet9.xml", f"<worksheet {main}><sheetData>{body}</sheetData></worksheet>")
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{office}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="{r}"/>' for i, (n, r, _) in enumerate(sheets, 1)) + "</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
            f'<Relationship Id="{r}" Target="worksheets/{f}"/>' for _, r, f in sheets) + "</Relationships>")
        if shared:
            book.writestr("xl/sharedStrings.xml", f"<sst {main}>" + "".join(f"<si><t>{t}</t></si>" for t in texts) + "</sst>")
    return out.getvalue()


def test_workbooks_give_reports_or_a_reason(spark, scratch):
    whole = workbook([["Inventory", "Note", "Date"], [1800, "x", 43831], [None, None, None], ["n/a", None, "2020-01-10"], [5.5, None, None]], shared=True, second=True)
    rows = [(1, "a", workbook([["Date", "Inventory"], [1, 7], [61, 8]])), (2, "b", whole), (3, "c", whole), (4, "d", None),
            (5, "e", whole[:300]), (6, "f", workbook([["date", "Inventory"], [43831, 1]])), (7, "g", workbook([]))]
    reports, aside = ingest.ingest_storage_workbooks(spark.createDataFrame(rows, SCHEMAS["storage_workbooks"]), f"{scratch}/out")
    twice = [(n, d, v) for n in (2, 3) for d, v in ((DAY(2020, 1, 1), 1800.0), (DAY(2020, 1, 10), None))]
    assert sorted(map(tuple, reports.collect()), key=str) == sorted([(1, DAY(1900, 1, 1), 7.0), (1, DAY(1900, 3, 1), 8.0)] + twice, key=str)
    assert {r.file_no: r.reason for r in aside.collect()} == {
        4: "empty file", 5: "damaged workbook: BadZipFile", 6: "no heading Date", 7: "no heading Date or Inventory"}


def test_a_folder_of_workbooks_equals_the_parquet_reports(spark, scratch):
    reports = [(DAY(2020, 1, 3), 3100.0), (DAY(2020, 1, 10), None), (DAY(2020, 1, 17), 2950.0)]
    for name, some in (("one", reports[:2]), ("two", reports[2:])):
        with open(f"{scratch}/{name}.xlsx", "wb") as file:
            file.write(workbook([["Date", "Inventory"], *([(d - DAY(1899, 12, 30)).days, v] for d, v in some)]))
    got, aside = ingest.ingest_storage_workbooks(workbooks.workbook_folder(spark, scratch), f"{scratch}/out", keep=["path"])
    table = ingest.ingest_storage_reports(spark, spark.createDataFrame(reports, SCHEMAS["gas_storage"]), f"{scratch}/table")
    assert sorted(map(tuple, got.select("date", "inventory").collect()), key=str) == sorted(map(tuple, table.collect()), key=str)
    assert aside.count() == 0


def test_exported_files_are_sorted_overall(spark, scratch):
    """Half of all rows have one key; nulls come first and capitals before small letters."""
    rows = [(["b", "a", "B", None, "é"][i % 5] if i % 2 else "common", i % 7 or None, i) for i in range(3000)]
    table = spark.createDataFrame(rows, "name string, size long, other long").repartition(5)
    back = ingest.export_sorted(table, f"{scratch}/out", ["name", "size"], 6)
    files = sorted(set(back.inputFiles()))
    parts = [pq.read_table(f.removeprefix("file://")).to_pylist() for f in files]
    found = [r for p in parts for r in p]
    assert len(files) == 6 and max(map(len, parts)) < 1000
    assert [r["position"] for r in found] == list(range(1, 3001))
    order = lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0))
    assert [(r["name"], r["size"]) for r in found] == [r[:2] for r in sorted(rows, key=order)]
    assert sorted(r["other"] for r in found) == list(range(3000))


def test_gas_export_holds_the_whole_curve(spark, data_dir):
    base = str(data_dir / "odd")
    exported, curve = jobs.gas_curve_export(spark, base), jobs.gas_forward_curve(spark, base)
    assert exported.drop("position").exceptAll(curve).isEmpty() and curve.exceptAll(exported.drop("position")).isEmpty()


def test_settlement_files_in_any_order_give_one_table(spark, scratch):
    """A correction further down a file, one from a later file, one without a price, and a file twice."""
    day, curves = DAY(2023, 1, 4), spark.createDataFrame([(1, DAY(2023, 2, 1), DAY(2023, 1, 30), 1, 1, 1, 1, 1, 1)], SCHEMAS["forwards"])
    files = [[(1, 1, 1, day, 10.0), (1, 2, 1, day, 11.0), (1, 3, 2, day, 5.0)],
             [(2, 1, 1, day, None), (2, 2, 2, day, 6.0), (2, 3, 1, DAY(2023, 2, 1), 30.0)],
             [(3, 1, 2, day, float("nan")), (3, 2, 2, DAY(2023, 2, 1), 7.0)]]
    want = [(1, day, 11.0, 1, 2, DAY(2023, 2, 1), DAY(2023, 1, 30)), (1, DAY(2023, 2, 1), 30.0, 2, 3, DAY(2023, 2, 1), DAY(2023, 1, 30)),
            (2, day, 6.0, 2, 2, None, None), (2, DAY(2023, 2, 1), 7.0, 3, 2, None, None)]
    for number, order in enumerate([(0, 1, 2), (2, 1, 0, 1), (1, 0, 0, 2)]):
        for at in order:
            table = ingest.upsert_settlements(spark, spark.createDataFrame(files[at], SCHEMAS["settlement_files"]), curves, f"{scratch}/{number}")
        assert sorted(map(tuple, table.collect())) == want


def test_a_mark_lasts_until_the_next_quote_its_age_or_the_expiry(spark):
    prices = spark.createDataFrame([(1, DAY(2023, 1, 6), 10.0), (1, DAY(2023, 1, 6), 12.0), (1, DAY(2023, 1, 9), 20.0), (1, DAY(2023, 1, 10), None),
                                    (2, DAY(2023, 1, 6), 5.0), (2, DAY(2023, 1, 20), 6.0)], SCHEMAS["forward_prices"])
    curves = spark.createDataFrame([(1, None, DAY(2023, 1, 11), 1, 1, 1, 1, 1, 1)], SCHEMAS["forwards"])
    got = {(r.curve_id, r.date.day): (r.mark, r.quote_date.day, r.age_days) for r in fw.daily_forward_marks(prices, curves, max_age=4).collect()}
    assert got == {(1, d): (11.0, 6, d - 6) for d in (6, 7, 8)} | {(1, d): (20.0, 9, d - 9) for d in (9, 10, 11)} \
        | {(2, d): (5.0, 6, d - 6) for d in range(6, 11)} | {(2, d): (6.0, 20, d - 20) for d in range(20, 25)}
