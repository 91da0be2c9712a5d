"""Archive revisits and chat snapshots.  All captures and chats are made up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from basketry.llm.conversations import render_conversations
from basketry.llm.revisits import canonical_url, resolve_revisits

RECORDS = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, digest string, page string"


def day(n):
    return datetime(2024, 1, n)


def test_addresses_of_one_page_get_one_form(spark):
    forms = ["http://www.Site.org/A/", "https://site.org:443/A#x", "HTTPS://user@site.org/A", " site.org/A "]
    rows = spark.createDataFrame([(f,) for f in [*forms, "http://site.org/a", "http://site.org/A/?q=1", None]], "url string").select(canonical_url(F.col("url"))).collect()
    assert [r[0] for r in rows] == ["site.org/A"] * 4 + ["site.org/a", "site.org/A?q=1", None]


def test_revisits_take_the_latest_earlier_response(spark):
    u = "http://a.org/x"
    rows = [
        (1, u, day(1), 200, {"ETag": '"v1"', "Content-Length": "9", "Date": "1"}, "d1"),
        (2, u + "#top", day(2), 304, {"etag": 'W/"v1"', "content-length": "0", "date": "2"}, None),
        (3, u, day(3), 200, {"ETag": '"v2"'}, "d3"),
        (4, u, day(3), 304, {"ETag": '"v1"'}, None),
        (5, u, day(4), 304, {"ETag": '"v1"'}, None),
        (6, u, day(5), 304, {"Last-Modified": "x"}, None),
        (7, "http://b.org", day(5), 304, None, None),
        (8, None, day(5), 304, {}, None),
        (9, u, None, 304, {"ETag": '"v2"'}, None),
        (10, u, day(6), 500, {"ETag": '"v2"'}, None),
        (2, u + "#top", day(2), 304, {"etag": 'W/"v1"', "content-length": "0", "date": "2"}, None),
    ]
    got = resolve_revisits(spark.createDataFrame([(*r, "?") for r in rows], RECORDS)).collect()
    want = {2: (1, "resolved", "d1"), 4: (1, "resolved", "d1"), 5: (3, "changed", None), 6: (3, "unverified", None), 7: (None, "no_response", None), 8: (None, "no_response", None), 9: (None, "no_response", None)}
    assert {r.record_id: (r.response_id, r.outcome, r.digest) for r in got} == want
    assert len(got) == 8
    assert next(r.headers for r in got if r.record_id == 2) == {"etag": 'W/"v1"', "content-length": "9", "date": "2"}
    assert resolve_revisits(spark.createDataFrame([], RECORDS)).count() == 0


def test_a_page_with_very_many_captures_is_resolved_over_chunks(spark):
    times = spark.range(20_000).select(F.col("id").alias("record_id"), F.lit("http://a.org").alias("url"), F.timestamp_seconds("id").alias("captured_at"), F.when(F.col("id") % 5000 == 0, 200).otherwise(304).alias("status"))
    rows = times.withColumn("headers", F.create_map(F.lit("etag"), F.lit("e"))).withColumn("digest", F.col("record_id").cast("string"))
    got = resolve_revisits(rows)
    assert got.where("outcome != 'resolved' or response_id != floor(record_id / 5000) * 5000").count() == 0
    assert got.count() == 19_996


def test_snapshots_give_way_to_the_conversation_that_continues_them(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    logs = {1: talk[:2], 2: talk, 3: talk[:3], 4: talk, 5: [("user", "hi"), ("assistant", "no")], 6: talk[1:], 7: [("user", "hi")]}
    rows = [(c, t, role, text, 0) for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    rows += [(5, 1, "assistant", "no", 0), (None, 0, "user", "hi", 0), (8, None, None, None, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    got = {(r.conv_id, r.part): (r.n_turns, r.text) for r in render_conversations(turns, turns_per_part=3).collect()}
    mark = lambda role, text: f"<|im_start|>{role}\n{text or ''}<|im_end|>\n"
    assert set(got) == {(2, 0), (2, 1), (5, 0), (6, 0), (8, 0)}
    assert got[2, 0][1] + got[2, 1][1] == "".join(mark(*t) for t in talk)
    assert got[5, 0] == (2, mark("user", "hi") + mark("assistant", "no"))
    assert render_conversations(turns.limit(0)).count() == 0


def test_a_very_long_conversation_is_kept_whole(spark):
    long = spark.range(10_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    rows = long.union(long.where("turn < 9000").withColumn("conv_id", F.lit(2).cast("long")))
    got = render_conversations(rows).groupBy("conv_id").agg(F.sum("n_turns").alias("n"), F.count("*").alias("parts")).collect()
    assert [tuple(r) for r in got] == [(1, 10_000, 157)]
