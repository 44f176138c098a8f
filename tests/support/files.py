"""Helpers for writing small test archives, workbooks and population files."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cropledger.sources.tables import SCHEMAS

Grid = Mapping[int, Sequence[str | None]]

LANDED_AT = datetime(2006, 1, 1)
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_archive(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write an archive with the given rows and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_sheet_rows(
    dataset: str,
    grid: Grid,
    release: tuple[int, int] = (1, 1),
    file_name: str | None = None,
    landed_at: datetime = LANDED_AT,
) -> list[tuple]:
    """Convert a grid to rows of the ``report_rows`` table."""
    file_name = file_name or f"{dataset}.xlsx"
    return [
        (*release, dataset, file_name, row_no, list(cells), landed_at)
        for row_no, cells in grid.items()
    ]


def make_xlsx_package(sheets: Sequence[str], shared_strings: str = "") -> bytes:
    """Build a workbook from each sheet's row XML. The first sheet is stored as the highest-numbered sheet part."""
    sheet_ids = range(len(sheets), 0, -1)
    sheets_xml = "".join(
        f'<sheet name="Tab{n}" sheetId="{n}" r:id="rId{n}"/>' for n in sheet_ids
    )
    sheet_rels = [
        (f"rId{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml") for n in sheet_ids
    ]

    def make_rels_xml(*entries: tuple[str, str, str]) -> str:
        body = "".join(
            f'<Relationship Id="{rel_id}" Type="{_LINK_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f"<Relationships>{body}</Relationships>"

    parts = {
        "_rels/.rels": make_rels_xml(("rId1", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{_LINK_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": make_rels_xml(
            *sheet_rels, ("rId0", "sharedStrings", "texts.xml")
        ),
        "xl/texts.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
    }
    for n, rows in zip(sheet_ids, sheets):
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def make_workbook(grid: Grid) -> bytes:
    """Build a workbook from a grid, storing labels as shared strings and all other cells as inline strings."""
    shared_strings, rows = [], []
    for row_no, cells in sorted(grid.items()):
        cell_elements = []
        for index, text in enumerate(cells):
            if text is None:
                continue
            cell_ref = f"{_column_letters(index)}{row_no}"
            text_xml = "<t>" + escape(text, {"\r": "&#13;"}) + "</t>"
            if index == 0:
                cell_elements.append(
                    f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si>{text_xml}</si>")
            else:
                cell_elements.append(
                    f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
                )
        rows.append(f'<row r="{row_no}">{"".join(cell_elements)}</row>')
    return make_xlsx_package(
        ["".join(rows), '<row r="1"><c r="A1"><v>404</v></c></row>'],
        "".join(shared_strings),
    )


def csv_text(rows: Iterable[Sequence], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def read_csv_parts(folder: Path) -> list[list[list[str]]]:
    """Return the parsed rows of each CSV file under a local folder."""
    paths = sorted(folder.rglob("*.csv"))
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in paths
    ]


def read_csv_table(spark: SparkSession, folder: Path) -> DataFrame:
    """Read a folder of CSV part files with Spark's built-in reader, as an external consumer would."""
    return spark.read.csv(
        str(folder),
        header=True,
        inferSchema=True,
        multiLine=True,
        escape='"',
        nullValue="\0",
    )
