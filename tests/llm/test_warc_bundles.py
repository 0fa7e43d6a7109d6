import base64
import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from tickwise.llm.warc_bundles import archived_pages, read_records, write_bundles

COLUMNS = "page_id long, url string, html string"


def expected(rows):
    data = [(p, (h or "").encode()) for p, _, h in rows]
    first = {}
    for p, payload in data:
        ids = [x for x in (p, first.get(payload)) if x is not None]
        first[payload] = min(ids, default=None)
    out = []
    for p, payload in data:
        revisit = first[payload] is not None and p != first[payload]
        out.append((p, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "revisit" if revisit else "response", first[payload] if revisit else None))
    return sorted(out, key=str)


# Made-up pages: equal, empty, missing and very long payloads, an odd address, repeated and missing ids.
PAGES = [(3, "http://a/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b/ \r\nX: yé", None), (5, "u", ""), (9, "u", "x" * 3_000_000),
         (7, "u", "WARC/1.1\r\n\r\n"), (7, "u", "WARC/1.1\r\n\r\n"), (None, "u", "no id"), (None, "u", "<p>é</p>")]


def test_odd_pages(spark, tmp_path):
    spark.createDataFrame(PAGES, COLUMNS).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted((tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()), key=str) == expected(PAGES)


def test_one_record_is_read_by_its_offset(spark, scratch, monkeypatch):
    pages = [(i, f"http://h/{i}", f"page {i} " * 50) for i in range(500)]
    index = write_bundles(spark.createDataFrame(pages, COLUMNS).coalesce(1), scratch)
    one = read_records(index.where("page_id = 321")).first()
    assert (one.url, bytes(one.payload)) == ("http://h/321", pages[321][2].encode())
    file = index.first().file.removeprefix("file:")
    with open(file, "rb") as f:  # plain Zstandard readers see the records alone
        text = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert text.count(b"WARC-Record-ID") == 500


def test_frames_are_read_by_several_tasks(spark, scratch):
    """No two of these pages fit into one frame."""
    pages = spark.range(100).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.expr("repeat(concat('page ', id, ' '), 90000)").alias("html"))
    index = write_bundles(pages.coalesce(1), scratch)
    assert index.select("file", "frame").distinct().count() == 100
    read = read_records(index).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in read) == list(range(100))
    assert len({r.task for r in read}) > 1


def test_no_pages(spark, scratch):
    assert read_records(write_bundles(spark.createDataFrame([], COLUMNS), scratch)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_pages(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    got = archived_pages(spark, f"{data_root}/{folder}").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)
