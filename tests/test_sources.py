"""Raw page folders, CSV exports and label helpers."""

import os
import tempfile

from pyspark.sql import functions as F

from frames import assert_same
from lotpanel.sources import pages as pg
from lotpanel.sources.tables import read_csv_table, read_table, write_csv


def test_page_folder_extracts_like_the_table(spark, sf_dir):
    table = read_table(spark, sf_dir, "snapshot_pages").toPandas()
    folder = tempfile.mkdtemp(prefix="lotpanel-pages-")
    for row in table.itertuples():
        with open(os.path.join(folder, row.file_name), "w", encoding="utf-8") as fh:
            fh.write(row.html)
    pages = pg.read_snapshot_files(spark, folder)
    assert pages.count() == len(table)
    by_file = pg.extract_offers(pages).join(pages.select("page_id", "file_name"), "page_id").drop("page_id")
    expected = pg.extract_offers(read_table(spark, sf_dir, "snapshot_pages")).join(
        read_table(spark, sf_dir, "snapshot_pages").select("page_id", "file_name"), "page_id").drop("page_id")
    assert_same(by_file.select(*sorted(by_file.columns)), expected.select(*sorted(expected.columns)).toPandas(),
                ["file_name", "row_no"])
    codes = {r.file_name.split("_")[0] == r.semester_code for r in pages.select("file_name", "semester_code").collect()}
    assert codes == {True}


def test_csv_round_trip_keeps_text_ids_and_markers(spark, sf_dir):
    offers = read_table(spark, sf_dir, "offer_rows")
    path = tempfile.mkdtemp(prefix="lotpanel-csv-") + "/offers"
    write_csv(offers, path)
    back = read_csv_table(spark, path, "offer_rows")
    assert back.count() == offers.count()
    assert back.filter(F.col("course_id").startswith("0")).count() == offers.filter(
        F.col("course_id").startswith("0")).count()
    assert back.filter(F.col("cutoff_weight") == "N/A").count() == offers.filter(
        F.col("cutoff_weight") == "N/A").count()


def test_missing_column_fails_early(spark, sf_dir):
    import pytest
    from lotpanel.sources.tables import MissingColumns
    folder = tempfile.mkdtemp(prefix="lotpanel-missing-")
    # A damaged copy made up for the test: the table without its body column.
    read_table(spark, sf_dir, "scan_responses").drop("body").write.parquet(f"{folder}/scan_responses.parquet")
    with pytest.raises(MissingColumns, match="body"):
        read_table(spark, folder, "scan_responses")
