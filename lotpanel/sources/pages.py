"""Extraction of offering rows from raw result pages (partial-update HTML).

A page holds a ``DataGrid1`` table whose data rows are ``<tr>`` elements with class
``tdGrayLight`` or ``tdWhite``, each normally with ten ``<td>`` cells in offering
order. The extraction is a pattern match over the page text, done with built-in
regular-expression functions, one page per row, so it parallelises over pages.
"""

from __future__ import annotations

import html
import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpanel.functions.text import parse_number, ustrip

START_PAGE_MARK = "_init"
NO_DATA_MARK = "查無符合資料"
ROW_PATTERN = r'(?s)<tr\b[^>]*\bclass\s*=\s*"[^"]*(?:tdGrayLight|tdWhite)[^"]*"[^>]*>(.*?)</tr>'
CELL_PATTERN = r"(?s)<td\b[^>]*>(.*?)</td>"
TAG_PATTERN = r"<[^>]*>"
CELL_COUNT = 10
CELL_NAMES = ["semester_code", "department", "course_id", "section", "course_name", "target_unit",
              "grade_level", "course_type", "credits", "cutoff_weight"]
NUMERIC_CELLS = {"grade_level", "credits", "cutoff_weight"}
EXTRACT_COLUMNS = ["page_id", "row_no", *CELL_NAMES]

# Characters by reference: the names of HTML 5, and the numbers that stand for Windows-1252 bytes.
REFERENCES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")} | {
    f"#{n}": html.unescape(f"&#{n};") for n in [0, *range(128, 160)]}
REFERENCE_PATTERN = r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"


def read_snapshot_files(spark, folder: str, pattern: str = "*.html") -> DataFrame:
    """Read a folder of saved result pages (one HTML file per scrape) as page rows.

    Each file becomes one row (whole text); ``page_id`` is a stable hash of the file
    name and ``semester_code`` the part of the name before the first underscore.
    Start pages are kept here and recognised by ``page_kind`` like any other page.
    """
    raw = spark.read.text(f"{folder.rstrip('/')}/{pattern}", wholetext=True)
    name = F.col("_metadata.file_name")
    return raw.select(F.xxhash64(name).alias("page_id"), name.alias("file_name"),
                      F.substring_index(name, "_", 1).alias("semester_code"),
                      F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
                      F.col("value").alias("html"))


def page_kind(file_name: Column, html: Column) -> Column:
    return (F.when(file_name.contains(START_PAGE_MARK), "init")
            .when(html.contains(NO_DATA_MARK), "no_data").otherwise("data"))


def _after_ampersand(part: Column) -> Column:
    """Text from an ampersand on, given what follows it, with the reference there decoded."""
    name = F.regexp_extract(part, REFERENCE_PATTERN, 1)
    number = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10)).when(
        name.startswith("#"), F.substring(name, 2, 7)).cast("int")
    known = F.try_element_at(F.from_json(F.lit(json.dumps(REFERENCES)), "map<string,string>"),
                             F.coalesce(F.concat(F.lit("#"), number.cast("string")), name))
    valid = (number < 0xD800) | number.between(0xE000, 0x10FFFF)
    coded = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, number)), 8, "0")), "UTF-32")
    char = F.coalesce(known, coded, F.when(number.isNotNull(), "�"))
    return F.when((name == "") | char.isNull(), F.concat(F.lit("&"), part)).otherwise(
        F.concat(char, F.substr(part, F.char_length(name) + 2)))


def decode_references(text: Column) -> Column:
    """Decode character references that end in a semicolon, once: ``&amp;lt;`` gives ``&lt;``."""
    parts = F.split(text, "&")
    rest = F.transform(F.slice(parts, 2, F.size(parts)), _after_ampersand)
    return F.when(text.contains("&"), F.concat(F.get(parts, 0), F.array_join(rest, ""))).otherwise(text)


def cell_text(raw: Column) -> Column:
    """Cell text: inner tags removed, character references decoded, whitespace stripped."""
    return ustrip(decode_references(F.regexp_replace(raw, TAG_PATTERN, "")))


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per data row of every data page: page_id, row_no and its raw cells."""
    kind = page_kind(F.col("file_name"), F.col("html"))
    data = pages.filter(kind == "data").select(
        "page_id", "semester_code", F.regexp_extract_all("html", F.lit(ROW_PATTERN), 1).alias("rows"))
    rows = data.select("page_id", F.posexplode("rows").alias("pos", "row"))
    return rows.select("page_id", (F.col("pos") + 1).cast("int").alias("row_no"),
                       F.regexp_extract_all("row", F.lit(CELL_PATTERN), 1).alias("cells"))


def extract_offers(pages: DataFrame) -> DataFrame:
    """Typed offering rows of every kept data row (exactly ten cells)."""
    rows = page_rows(pages).filter(F.size("cells") == CELL_COUNT).withColumn("texts", F.transform("cells", cell_text))
    cols = []
    for i, name in enumerate(CELL_NAMES):
        text = F.get(F.col("texts"), i)
        cols.append((parse_number(text) if name in NUMERIC_CELLS else text).alias(name))
    return rows.select("page_id", "row_no", *cols)


def page_quality(pages: DataFrame) -> DataFrame:
    """Per page: kind, and data rows found, kept and rejected for a wrong cell count."""
    kind = page_kind(F.col("file_name"), F.col("html"))
    rows = F.regexp_extract_all("html", F.lit(ROW_PATTERN), 1)
    sizes = F.transform(rows, lambda r: F.size(F.regexp_extract_all(r, F.lit(CELL_PATTERN), 1)))
    is_data = kind == "data"
    data_rows = F.when(is_data, F.size(rows)).otherwise(0)
    kept = F.when(is_data, F.size(F.filter(sizes, lambda n: n == CELL_COUNT))).otherwise(0)
    out = pages.select("page_id", "file_name", kind.alias("kind"), data_rows.cast("int").alias("data_rows"),
                       kept.cast("int").alias("kept_rows"))
    return out.withColumn("bad_rows", (F.col("data_rows") - F.col("kept_rows")).cast("int"))


def extract_counts(pages: DataFrame) -> DataFrame:
    """Run counters: data, no-data and start pages, rows kept and dropped, as one row."""
    q = page_quality(pages)
    k = F.col("kind")
    return q.agg(F.count_if(k == "data").alias("data_pages"), F.count_if(k == "no_data").alias("no_data_pages"),
                 F.count_if(k == "init").alias("start_pages"), F.sum("kept_rows").cast("long").alias("kept_rows"),
                 F.sum("bad_rows").cast("long").alias("dropped_rows"))


def rows_per_semester(offers: DataFrame) -> DataFrame:
    return offers.groupBy("semester_code").agg(F.count(F.lit(1)).alias("rows"))


def write_offers(offers: DataFrame, path: str) -> None:
    offers.write.mode("errorifexists").partitionBy("semester_code").parquet(path)
