"""Workbook files: decoding uploaded .xlsx files into ledger rows, and
checking workbook loads for missing sheets and header cells.

Spark has no spreadsheet source, so each file is decoded inside a task with
``zipfile`` and a streaming XML parser (``mapInPandas``). A workbook cannot be
split, so parallelism comes from the number of files: the files are numbered,
and each is decoded by a task of its own, streaming rows out in Arrow batches.

Sheet choice: the purchase sheet is 'compras da semana', else the first
sheet; costs 'CUSTOS ', receipts 'Recebimentos', sales 'VENDAS ' (exact
names, trailing spaces included). Row 1 is the header; columns bind by the
header text without surrounding white space, case kept.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafebooks.functions.text import WHITE_SPACE_CHARS, amount_state, strip_ws
from cafebooks.operators.ranking import positions
from cafebooks.sources.tables import read_table

# Sheet names of the ledgers in a 'livro' workbook (exact, trailing spaces kept).
PURCHASE_SHEET = "compras da semana"
LEDGER_SHEETS = {"cost": "CUSTOS ", "receipt": "Recebimentos", "sale": "VENDAS "}
# Header cells each ledger sheet must have (compared after trimming, case kept).
REQUIRED_HEADERS = {
    "purchase": ("Data", "tipo", "Itens", "QUANTIDADE", "TOTAL"),
    "cost": ("DATA", "TIPO", "VALOR"),
    "receipt": ("Data", "Fonte", "VALOR"),
    "sale": ("Data", "TOTAL"),
}
# Header text -> field, for binding the columns of any ledger sheet.
FIELD_HEADERS = {
    "ts": ("Data", "DATA"),
    "category": ("tipo", "TIPO", "Fonte"),
    "item": ("Itens",),
    "quantity": ("QUANTIDADE",),
    "amount": ("TOTAL", "VALOR"),
}

DECODED_SCHEMA = ("record string, source_file string, ledger string, row_num int, "
                  "ts timestamp_ntz, category string, item string, quantity double, "
                  "amount decimal(18,2), amount_text string, problem string, detail string")

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_AMOUNT = re.compile(r"-?[0-9]+([.][0-9]+)?")
_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_CENT = Decimal("0.01")
_MAX_MONEY = Decimal("9999999999999999.99")


def _strip(text: str | None) -> str | None:
    return None if text is None else text.strip(WHITE_SPACE_CHARS)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(z.open("xl/sharedStrings.xml")):
        if elem.tag == f"{_NS}si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def _sheets(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """[(sheet name, part path)] in workbook order, and whether dates are 1904-based."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(f"{_NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "").lower() in ("1", "true")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_NS}Relationship")}
    out = []
    for s in wb.iter(f"{_NS}sheet"):
        t = target.get(s.get(f"{_REL_NS}id"), "")
        t = t.lstrip("/")
        part = t if t.startswith("xl/") else f"xl/{t}"
        out.append((s.get("name"), part))
    return out, date1904


def _cell_value(c, strings: list[str]):
    """A cell's value: str, float or None (formula cells give their cached value)."""
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(f"{_NS}is")
        return _text_of(is_) if is_ is not None else None
    v = c.find(f"{_NS}v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return strings[int(v.text)]
    if t in ("str", "e"):
        return v.text
    if t == "b":
        return float(v.text)
    try:
        return float(v.text)
    except ValueError:
        return v.text


def _rows(z: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict]]:
    """(row number, {column index: value}) for each row holding any value."""
    r = 0
    for _, elem in ET.iterparse(z.open(part)):
        if elem.tag != f"{_NS}row":
            continue
        # Rows and cells may come without a reference: they follow the one before.
        r = int(elem.get("r") or r + 1)
        cells, col = {}, -1
        for c in elem.iter(f"{_NS}c"):
            m = _CELL_REF.match(c.get("r") or "")
            col = _column_index(m.group(1)) if m else col + 1
            val = _cell_value(c, strings)
            if val is not None and val != "":
                cells[col] = val
        elem.clear()
        if cells:
            yield r, cells


def _to_ts(v, date1904: bool):
    if isinstance(v, float):
        base = _EPOCH_1904 if date1904 else _EPOCH_1900
        try:
            return base + dt.timedelta(seconds=round(v * 86400))
        except OverflowError:
            return None
    s = _strip(v)
    if s and _ISO_DATE.fullmatch(s):
        try:
            return dt.datetime.fromisoformat(s)
        except ValueError:
            return None
    return None


def _to_amount(v):
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        d = Decimal(repr(v))
    else:
        s = _strip(v)
        if not s or not _AMOUNT.fullmatch(s):
            return None
        d = Decimal(s)
    try:
        q = d.quantize(_CENT, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) <= _MAX_MONEY else None


def _to_text(v):
    if v is None or isinstance(v, str):
        return v
    return str(int(v)) if v.is_integer() else repr(v)


def _to_number(v):
    if isinstance(v, float):
        return v
    s = _strip(v)
    return float(s) if s and _AMOUNT.fullmatch(s) else None


def _choose_ledger_sheets(sheets: list[tuple[str, str]]) -> dict[str, str]:
    names = {name: part for name, part in sheets}
    chosen = {}
    if PURCHASE_SHEET in names:
        chosen["purchase"] = names[PURCHASE_SHEET]
    elif sheets:
        chosen["purchase"] = sheets[0][1]
    for ledger, name in LEDGER_SHEETS.items():
        if name in names:
            chosen[ledger] = names[name]
    return chosen


# What a damaged file may raise: a bad archive or checksum, a missing part, malformed XML,
# numbers that are none, references out of range.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, KeyError, IndexError, TypeError,
           ValueError, ET.ParseError, RuntimeError)


def decode_workbook(path: str, content: bytes) -> Iterator[dict]:
    """Decoded ledger rows of one workbook, then its problems, as records."""
    def problem(kind, ledger=None, detail=None):
        return {"record": "problem", "source_file": path, "ledger": ledger,
                "problem": kind, "detail": detail}

    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheets, date1904 = _sheets(z)
        strings = _shared_strings(z)
    except _DAMAGE as exc:
        yield problem("unreadable", detail=f"{type(exc).__name__}: {exc}")
        return
    chosen = _choose_ledger_sheets(sheets)
    for ledger in ("cost", "receipt"):
        if ledger not in chosen:
            yield problem("missing_sheet", ledger, LEDGER_SHEETS[ledger])
    for ledger, part in chosen.items():
        try:
            rows = _rows(z, part, strings)
            header: dict[int, str] = {}
            bound: dict[str, int] = {}
            for r, cells in rows:
                if r == 1:
                    header = {i: _strip(_to_text(v)) for i, v in cells.items()}
                    by_text = {}
                    for i, text in sorted(header.items()):
                        by_text.setdefault(text, i)
                    for field, names in FIELD_HEADERS.items():
                        for n in names:
                            if n in by_text:
                                bound[field] = by_text[n]
                                break
                    for req in REQUIRED_HEADERS[ledger]:
                        if req not in by_text:
                            yield problem("missing_column", ledger, req)
                    continue
                if r < 1:
                    continue

                def get(field):
                    i = bound.get(field)
                    return None if i is None else cells.get(i)

                yield {"record": "row", "source_file": path, "ledger": ledger, "row_num": r,
                       "ts": _to_ts(get("ts"), date1904) if get("ts") is not None else None,
                       "category": _to_text(get("category")), "item": _to_text(get("item")),
                       "quantity": _to_number(get("quantity")),
                       "amount": _to_amount(get("amount")) if get("amount") is not None else None,
                       "amount_text": _to_text(get("amount"))}
            if not header:
                for req in REQUIRED_HEADERS[ledger]:
                    yield problem("missing_column", ledger, req)
        except _DAMAGE as exc:
            yield problem("unreadable_sheet", ledger, f"{type(exc).__name__}: {exc}")


_ARROW_SCHEMA = pa.schema([
    ("record", pa.string()), ("source_file", pa.string()), ("ledger", pa.string()),
    ("row_num", pa.int32()), ("ts", pa.timestamp("us")), ("category", pa.string()),
    ("item", pa.string()), ("quantity", pa.float64()), ("amount", pa.decimal128(18, 2)),
    ("amount_text", pa.string()),
    ("problem", pa.string()), ("detail", pa.string()),
])


def _decode_batches(batches: Iterator[pa.RecordBatch], batch_rows: int = 20000
                    ) -> Iterator[pa.RecordBatch]:
    buf: list[dict] = []
    for batch in batches:
        cols = batch.to_pydict()
        for path, content in zip(cols["path"], cols["content"]):
            for rec in decode_workbook(path, content):
                buf.append(rec)
                if len(buf) >= batch_rows:
                    yield pa.RecordBatch.from_pylist(buf, schema=_ARROW_SCHEMA)
                    buf = []
    if buf:
        yield pa.RecordBatch.from_pylist(buf, schema=_ARROW_SCHEMA)


def decode_workbooks(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode a DataFrame of files (``path``, ``content``) into row and problem
    records (``record`` = 'row' or 'problem'); see :data:`DECODED_SCHEMA`.

    Each file is decoded by a task of its own unless ``partitions`` says otherwise.
    Persist or write the result before reading both record kinds from it.
    """
    if partitions is None:
        partitions = max(1, files.count())
    numbers = positions(files.select("path").distinct(), [], [F.col("path")], "number")
    spread = (files.select("path", "content").join(numbers, "path")
              .repartitionById(partitions, F.col("number") % partitions).drop("number"))
    return spread.mapInArrow(_decode_batches, DECODED_SCHEMA)


def workbook_rows(decoded: DataFrame, raw_text: bool = False) -> DataFrame:
    """Decoded ledger rows, with the text of their amount cells if ``raw_text``."""
    return decoded.where(F.col("record") == "row").select(
        "source_file", "ledger", "row_num", "ts", "category", "item", "quantity", "amount",
        *["amount_text"] * raw_text)


def workbook_problems(decoded: DataFrame) -> DataFrame:
    """Files that cannot be opened and missing sheets or header cells."""
    return decoded.where(F.col("record") == "problem").select(
        "source_file", "ledger", "problem", "detail")


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files of a folder as (path, modified_at, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", F.col("modificationTime").alias("modified_at"), "length", "content"))


def read_uploaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arquivos", ("path", "modified_at", "content"))


def to_raw_ledgers(rows: DataFrame, files: DataFrame) -> dict[str, DataFrame]:
    """Decoded rows in the shape of the raw ledger tables, ready to append.

    The store comes from the 'loja_<id>' folder of the path and the load time
    from the file's modification time; rows of files that name no store have a null
    store. Amounts keep the text of their cells, but for numbers stored with an
    exponent, which are written out.
    """
    meta = files.select(F.col("path").alias("source_file"),
                        F.col("modified_at").cast("timestamp_ntz").alias("loaded_at"),
                        F.regexp_extract("path", r"loja_([0-9]+)", 1).try_cast("bigint")
                        .alias("store_id")).distinct()
    r = rows.join(meta, "source_file")
    base = ["source_file", "row_num", "store_id", F.col("ts").alias("data")]
    amount_text = F.when(F.col("amount").isNull() | (amount_state("amount_text") == "ok"), F.col("amount_text")
                         ).otherwise(F.col("amount").cast("string"))
    return {
        "compras": r.where(F.col("ledger") == "purchase").select(
            *base, F.col("category").alias("tipo"), F.col("item").alias("itens"),
            F.col("quantity").alias("quantidade"), amount_text.alias("total"), "loaded_at"),
        "custos": r.where(F.col("ledger") == "cost").select(
            *base, F.col("category").alias("tipo"), amount_text.alias("valor"), "loaded_at"),
        "recebimentos": r.where(F.col("ledger") == "receipt").select(
            *base, F.col("category").alias("fonte"), amount_text.alias("valor"), "loaded_at"),
        "vendas": r.where(F.col("ledger") == "sale").select(
            *base, amount_text.alias("total"), "loaded_at"),
    }


def write_raw_ledgers(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write (replace) the raw ledger tables decoded from workbook files."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")


# --- checking workbook loads from their sheet listing ---------------------

def validate_workbooks(sheets: DataFrame) -> DataFrame:
    """Missing cost or receipt sheets and missing required header cells of
    every workbook load (source_file, loaded_at), from the sheet listing
    (one row per sheet: sheet_index, sheet_name, header)."""
    s = sheets.select("source_file", "loaded_at", "store_id", "sheet_index", "sheet_name",
                      "header").distinct()
    role = (F.when(F.col("sheet_name") == PURCHASE_SHEET, F.array(F.lit("purchase:0")))
            .otherwise(F.array()))
    role = F.array_union(role, F.when(F.col("sheet_index") == 0, F.array(F.lit("purchase:1")))
                         .otherwise(F.array()))
    for ledger, name in LEDGER_SHEETS.items():
        role = F.array_union(role, F.when(F.col("sheet_name") == name,
                                          F.array(F.lit(f"{ledger}:0"))).otherwise(F.array()))
    cand = (s.withColumn("_role", F.explode(role))
            .withColumn("ledger", F.split("_role", ":")[0])
            .withColumn("_prio", F.split("_role", ":")[1].cast("int")))
    load = ["source_file", "loaded_at", "store_id"]
    best = F.min(F.struct("_prio", "sheet_index", "header"))
    chosen = cand.groupBy(*load, "ledger").agg(best.alias("_b")).select(
        *load, "ledger", F.col("_b.header").alias("header"))
    loads = s.select(*load).distinct()
    needed = F.array(*[F.lit(x) for x in ("cost", "receipt")])
    missing_sheets = (loads.select(*load, F.explode(needed).alias("ledger"))
                      .join(chosen, [*load, "ledger"], "left_anti")
                      .select(*load, "ledger", F.lit("missing_sheet").alias("problem"),
                              F.lit(None).cast("string").alias("column")))
    req = F.map_from_arrays(
        F.array(*[F.lit(k) for k in REQUIRED_HEADERS]),
        F.array(*[F.array(*[F.lit(c) for c in v]) for v in REQUIRED_HEADERS.values()]))
    trimmed = F.transform("header", lambda h: strip_ws(h))
    missing_cols = (chosen.withColumn("column", F.explode(F.element_at(req, F.col("ledger"))))
                    .where(~F.array_contains(F.array_compact(trimmed), F.col("column")))
                    .select(*load, "ledger", F.lit("missing_column").alias("problem"), "column"))
    return missing_sheets.unionByName(missing_cols).select(
        "source_file", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "store_id",
        "ledger", "problem", "column")
