"""Probe classification, scan summaries and page extraction."""

import html
import tempfile
from html.parser import HTMLParser

import pandas as pd
import pytest

from frames import assert_same
from lotpanel.operators.scan import classify_probes, write_status_log
from lotpanel.plans import scan_jobs as sj
from lotpanel.sources.pages import decode_references, write_offers
from lotpanel.sources.tables import read_table

CASES = [
    ("scan_status_classify", sj.scan_status_classify, sj.SCAN_STATUS_CLASSIFY_SQL, ["probe_id"]),
    ("scan_summary", sj.scan_summary, sj.SCAN_SUMMARY_SQL, ["scan_run"]),
    ("scan_coverage", sj.scan_coverage, sj.SCAN_COVERAGE_SQL, ["scan_run", "code"]),
    ("scan_latest_status", sj.scan_latest_status, sj.SCAN_LATEST_STATUS_SQL, ["ayearsms"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql, keys):
    assert_same(job(spark, sf_dir), duck.execute(sql).fetchdf(), keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql, keys):
    assert_same(job(spark, odd_dir), duck_odd.execute(sql).fetchdf(), keys)


class _Rows(HTMLParser):
    """Brute-force reading of data rows with the standard-library HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.row, self.cell, self.in_row = [], None, None, False

    def handle_starttag(self, tag, attrs):
        cls = dict(attrs).get("class") or ""
        if tag == "tr":
            self.in_row = "tdGrayLight" in cls or "tdWhite" in cls
            self.row = [] if self.in_row else None
        elif tag == "td" and self.in_row:
            self.cell = []

    def handle_endtag(self, tag):
        if tag == "td" and self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row, self.in_row = None, False

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def _num(s):
    if s and all(c in "0123456789." for c in s) and s[0].isdigit() and s.count(".") <= 1 and not s.endswith("."):
        return float(s)
    return None


def brute_extract(pages: pd.DataFrame):
    out, quality = [], []
    for p in pages.itertuples():
        kind = "init" if "_init" in p.file_name else ("no_data" if "查無符合資料" in p.html else "data")
        rows = []
        if kind == "data":
            parser = _Rows()
            parser.feed(p.html)
            rows = parser.rows
        kept = [r for r in rows if len(r) == 10]
        quality.append((p.page_id, p.file_name, kind, len(rows), len(kept), len(rows) - len(kept)))
        for i, r in enumerate(rows, 1):
            if len(r) == 10:
                out.append((p.page_id, i, *r[:6], _num(r[6]), r[7], _num(r[8]), _num(r[9])))
    cols = ["page_id", "row_no", "semester_code", "department", "course_id", "section", "course_name",
            "target_unit", "grade_level", "course_type", "credits", "cutoff_weight"]
    qcols = ["page_id", "file_name", "kind", "data_rows", "kept_rows", "bad_rows"]
    return pd.DataFrame(out, columns=cols), pd.DataFrame(quality, columns=qcols)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_page_extraction_matches_html_parser(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    pages = read_table(spark, base, "snapshot_pages").toPandas()
    rows, quality = brute_extract(pages)
    assert_same(sj.offer_extract(spark, base), rows, ["page_id", "row_no"])
    assert_same(sj.page_quality_counts(spark, base), quality, ["page_id"])


def test_character_references(spark):
    # Made up for the test: named, decimal and hexadecimal references, and text that only looks like one.
    texts = ["", "plain", "a &amp; b", "&amp;lt;", "&lt;&gt;&quot;&apos;&nbsp;|", "&#39;&#x4E2D;&#25991;&#128512;",
             "&eacute;&hellip;&NotEqualTilde;", "&#128;&#0;&#xD800;&#x110000;", "AT&T & co; &unknown; &", "&&amp;"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(decode_references(rows.t)).collect()] == [html.unescape(t) for t in texts]


def test_written_tables_read_back(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="lotpanel-written-")
    offers = sj.offer_extract(spark, sf_dir)
    write_offers(offers, f"{out}/offers")
    back = spark.read.parquet(f"{out}/offers")
    assert back.count() == offers.count() and "semester_code=" in back.inputFiles()[0]
    status = classify_probes(sj.probes(spark, sf_dir))
    write_status_log(status, f"{out}/log")
    codes = [int(r.ayearsms) for r in spark.read.parquet(f"{out}/log").collect() if r.ayearsms and r.ayearsms.isdigit()]
    assert codes == sorted(codes) and len(codes) > 0
