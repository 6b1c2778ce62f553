"""Weekly storage reports from Office Open XML workbooks, opened in Spark tasks.

Only the first sheet counts. Its first row names the columns; each later row
with a date is one report. A workbook that can't be opened or lacks a heading
gives one row with the ``reason`` instead, so that the others still load.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

HEADINGS = ("Date", "Inventory")
MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"


def sheet_rows(content: bytes) -> Iterator[dict[str, str]]:
    """The rows of a workbook's first sheet: cell texts by column letters."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        first = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f".//{MAIN}sheet").get(REL_ID)
        targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(REL)}
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [text_of(s) for s in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        sheet = ElementTree.fromstring(book.read(posixpath.join("/xl", targets[first]).lstrip("/")))
        for row in sheet.iter(f"{MAIN}row"):
            cells = {}
            for at, cell in enumerate(row.iter(f"{MAIN}c")):
                column = cell.get("r", "").rstrip("0123456789") or str(at)
                value = cell.find(f"{MAIN}v")
                text = text_of(cell) if value is None else value.text or ""
                cells[column] = shared[int(text)] if cell.get("t") == "s" and text else text
            yield cells


def text_of(element: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{MAIN}t"))


def number_of(text: str) -> float | None:
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def date_of(text: str) -> dt.date | None:
    """A date from a day number (1 is 1900-01-01) or from text such as 2020-01-01."""
    days = number_of(text)
    try:
        if days is None:
            return dt.date.fromisoformat(text.strip()[:10])
        # Spreadsheets count a 29 February 1900 that never was.
        return dt.date(1899, 12, 30 + (days < 60)) + dt.timedelta(math.floor(days)) if days >= 1 else None
    except (ValueError, OverflowError):
        return None


def storage_reports(content: bytes | None) -> tuple[list[tuple[dt.date, float | None]], str | None]:
    """Dates and inventories of a workbook, or why it can't be used."""
    if not content:
        return [], "empty file"
    try:
        rows = list(sheet_rows(content))
    except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, IndexError, ValueError,
            EOFError, AttributeError, NotImplementedError, RuntimeError, OSError) as error:
        return [], f"damaged workbook: {type(error).__name__}"
    columns = {text: column for column, text in reversed((rows[0] if rows else {}).items())}
    missing = [h for h in HEADINGS if h not in columns]
    if missing:
        return [], f"no heading {' or '.join(missing)}"
    date, inventory = (columns[h] for h in HEADINGS)
    found = [(date_of(r.get(date, "")), number_of(r.get(inventory, ""))) for r in rows[1:]]
    return [r for r in found if r[0]], None


def workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """The workbooks of a folder: ``path`` and ``content`` of each file."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")


def decoded_workbooks(files: DataFrame, keep: Sequence[str], content: str = "content") -> DataFrame:
    """One row per report: the columns ``keep`` of its file, ``date``, ``inventory``
    and a null ``reason``. Unusable files give one row with a reason."""
    def run(batches):
        for batch in batches:
            at, dates, inventories, reasons = [], [], [], []
            for row, value in enumerate(batch.column(content)):
                reports, reason = storage_reports(value.as_py())
                for date, inventory in reports if reason is None else [(None, None)]:
                    at.append(row)
                    dates.append(date)
                    inventories.append(inventory)
                    reasons.append(reason)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(at, pa.int64())) for c in keep), pa.array(dates, pa.date32()),
                 pa.array(inventories, pa.float64()), pa.array(reasons, pa.string())], names=[*keep, "date", "inventory", "reason"])

    kept = ", ".join(f"`{c}` {files.schema[c].dataType.simpleString()}" for c in keep)
    return files.select(*keep, content).mapInArrow(run, f"{kept}, date date, inventory double, reason string")
