"""Web archives by exact round trips, URL rules by hand."""

import base64
import hashlib

import zstandard
from pyarrow import fs
from pyspark.sql import functions as F

from subcycle.llm import urls, warc
from subcycle.session import output_dir

# Made-up pages: repeated and empty payloads, a null id, line breaks that look like record ends.
PAGES = [(3, "http://a.org/1", "same"), (1, "http://a.org/2", "same"), (2, None, "WARC/1.1\r\n\r\n: é\r\n\r\n"), (4, "u", ""),
         (5, "u\r\nX: y", None), (6, "u", "x" * 3_000_000), (1, "http://a.org/2", "same"), (None, "u", "same"), (None, "u", "alone")]


def records(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    marked = warc.mark_revisits(pages, "page_id", "html")
    return marked.select(F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("record_id"), F.col("url").alias("uri"),
                         F.col("html").alias("payload"), F.col("refers_to").cast("string").alias("refers_to"))


def test_archives_give_back_what_was_written(spark):
    index = warc.write_archives(records(spark), output_dir(spark, "test-archives"), "2025-01-01T00:00:00Z")
    got = warc.read_archives(index).collect()
    first = {"": "4", "same": "1"}
    want = []
    for page_id, _, html in PAGES:
        data, own = (html or "").encode(), "none" if page_id is None else str(page_id)
        refers = first.get(html or "")
        refers = None if refers == own else refers
        want.append((own, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if refers else "response", refers or "", "" if refers else html or ""))
    assert sorted((r["record_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"] or "",
                   r["payload"] or "") for r in got) == sorted(want)
    places = lambda rows: sorted((r["record_id"], r["bundle"], r["frame"], r["offset"]) for r in rows)
    assert places(got) == places(index.collect())


def test_one_frame_is_read_by_its_place_and_whole_bundles_by_any_decoder(spark):
    index = warc.write_archives(records(spark), output_dir(spark, "test-archives"), "2025-01-01T00:00:00Z")
    row = index.where("record_id = '2'").first()
    got = warc.read_archives(index, index.where("record_id = '2'")).where(F.col("offset") == row["offset"]).collect()
    assert [r["payload"] for r in got] == [PAGES[2][2]]
    store, path = fs.FileSystem.from_uri(row["bundle"])
    with store.open_input_file(path) as file:
        text = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
    assert text.count(b"WARC-Record-ID") == index.where(F.col("bundle") == row["bundle"]).count()


def test_no_pages_give_no_archive(spark):
    none = records(spark).where("false")
    assert warc.read_archives(warc.write_archives(none, output_dir(spark, "test-archives"), "d")).count() == 0


def test_urls_are_judged_by_rules_then_aliases(spark):
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("bad.com", "/fine/", "allow"), ("com", "/x", "block"),
                                   ("good.net", "/", "allow")], urls.RULES)
    canonical = '<head><link href="{}" rel="canonical"></head>'
    pages = [("http://BAD.com/a?q", None, "bad.com", "/a", "bad.com/", "block"),
             ("http://www.bad.com/fine/1", "", "www.bad.com", "/fine/1", "bad.com/fine/", "allow"),
             ("http://notbad.com/a", "", "notbad.com", "/a", None, "allow"),
             ("http://other.org/copy", canonical.format("http://bad.com/z"), "other.org", "/copy", None, "block"),
             ("http://m.other.org/copy/#top", "", "m.other.org", "/copy/", None, "block"),
             ("http://both.org/", canonical.format("http://bad.com/a"), "both.org", "/", None, "block"),
             ("http://free.org/", canonical.format("http://bad.com/fine/1"), "free.org", "/", None, "allow"),
             ("http://root.org/r", '<meta http-equiv="refresh" content="0; url=/copy">', "root.org", "/r", None, "allow"),
             ("http://x.com", "", "x.com", "", None, "allow"), ("no scheme", "", "", "", None, "allow"),
             (None, None, "", "", None, "allow"), ("http://x.com", "", "x.com", "", None, "allow")]
    table = spark.createDataFrame([(u, h, "kept", "old") for u, h, *_ in pages], "url string, html string, extra string, rule string")
    judged = urls.judge_urls(table, "url", rules, urls.page_links(table, "url", "html"))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted((tuple(r) for r in judged.select("url", "host", "path", "rule", "verdict").collect()), key=key) == \
        sorted(((u, *rest) for u, _, *rest in pages), key=key)
    assert judged.columns == ["url", "html", "extra", "host", "path", "rule", "verdict"]


def test_blocks_carry_over_relative_links_and_other_forms_of_their_targets(spark):
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("a.org", "/bad/", "block")], urls.RULES)
    tag = '<link rel="canonical" href="{}">'
    pages = [("http://a.org/x/1", tag.format("../bad/1"), "block"), ("http://a.org/x/2", tag.format("1"), "block"),
             ("http://b.org/x", tag.format("//bad.com/x"), "block"), ("http://c.org/x", tag.format("http://b.org/x/?from=c"), "block"),
             ("http://d.org/x", tag.format("y.html"), "allow"), ("http://e.org/x", tag.format("mailto:me"), "allow"),
             ("http://f.org/x", tag.format("http://[bad.com/"), "allow")]
    table = spark.createDataFrame([p[:2] for p in pages], "url string, html string")
    judged = urls.judge_urls(table, "url", rules, urls.page_links(table, "url", "html")).collect()
    assert {r["url"]: r["verdict"] for r in judged} == {u: v for u, _, v in pages}


def test_an_allowed_alias_outweighs_a_blocked_one(spark):
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("good.net", "/", "allow")], urls.RULES)
    links = spark.createDataFrame([("http://a.org/", "http://bad.com/"), ("http://a.org/", "http://good.net/")], "url string, target string")
    pages = spark.createDataFrame([("http://a.org/",), ("http://bad.com/",)], "url string")
    assert {r["url"]: r["verdict"] for r in urls.judge_urls(pages, "url", rules, links).collect()} == \
        {"http://a.org/": "allow", "http://bad.com/": "block"}
    assert urls.judge_urls(pages.where("false"), "url", rules, links.where("false")).count() == 0
