"""Not-modified revisit records of web archives, resolved to the responses that they repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.ordered import in_chunks
from basketry.sources.scratch import stored

#: Header fields that describe the stored body; a not-modified answer may not change them.
KEPT_FIELDS = ("connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column | str) -> Column:
    """One form for the addresses of one page: no scheme, user part, leading www, default port, fragment or trailing slash; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$|^(?i:https?)://(?:[^/@?#]*@)?(?i:www\d*\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/+(?=\?|$)", ""))


def _fields(headers: Column) -> Column:
    """Header names in lower case; of a repeated name the last value stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def merged_headers(stored_fields: Column, new_fields: Column) -> Column:
    """A stored response's header fields, updated by those that a not-modified answer may change."""
    allowed = F.map_filter(new_fields, lambda k, v: ~k.isin(*KEPT_FIELDS) & v.isNotNull())
    return F.map_concat(F.map_filter(stored_fields, lambda k, _: ~F.map_contains_key(allowed, k)), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit to the latest earlier full response for its address.

    `records` needs record_id, url, captured_at (timestamp), status (304 for a
    revisit, 200 for a full response), headers (map of string to string) and
    digest (of the body); other columns are ignored.  Returns one row for each revisit:
    record_id, canonical_url, captured_at, response_id, digest, headers and outcome:

    * resolved: the validators agree; headers are the response's, updated by the
      permitted ones of the revisit, and digest names the body;
    * changed: ETag, or without a common ETag Last-Modified, differs, so the
      body is another one; response_id says with what it was compared;
    * unverified: the two have no validator in common;
    * no_response: nothing full was captured earlier, or url or time is null.

    Only a resolved revisit gets a digest and merged headers; others keep their
    own headers.  A response of the same moment isn't earlier.  Of responses of one
    moment the one with the largest record_id counts.  Repeated rows stay.
    Ids may be of any type that can be ordered.
    """
    fields = _fields(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    rows = records.where(F.col("status").isin(200, 304)).select("record_id", canonical_url(F.col("url")).alias("page"), "captured_at", (F.col("status") == 200).alias("full"), fields.alias("fields"), "digest")
    placed = rows.where("page is not null and captured_at is not null")
    chunks = in_chunks(placed, "page", ["captured_at", "full", "record_id"], "captures")
    response = F.when(F.col("full"), F.struct("record_id", "fields", "digest", "captured_at"))
    ordered = Window.partitionBy("page", "chunk").orderBy("captured_at", "full", "record_id")
    here = chunks.withColumn("here", F.last(response, ignorenulls=True).over(ordered)).where("not full")
    last = chunks.where("full").groupBy("page", "chunk").agg(F.max_by(F.struct("record_id", "fields", "digest", "captured_at"), F.struct("captured_at", "record_id")).alias("last"))
    every = chunks.select("page", "chunk").distinct().join(last, ["page", "chunk"], "left")
    earlier = Window.partitionBy("page").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(every.select("page", "chunk", F.last("last", ignorenulls=True).over(earlier).alias("before")).where("before is not null"), "responses")
    found = here.join(before, ["page", "chunk"], "left").withColumn("r", F.coalesce("here", "before"))
    tag, date = F.lit("etag"), F.lit("last-modified")

    def agrees(name: Column) -> Column:
        weak = lambda c: F.regexp_replace(F.trim(c), "^W/", "")
        return weak(F.col("fields")[name]) == weak(F.col("r")["fields"][name])

    same = F.coalesce(agrees(tag), agrees(date))
    outcome = F.when(F.col("r").isNull(), "no_response").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    resolved = F.col("outcome") == "resolved"
    columns = [
        "record_id",
        F.col("page").alias("canonical_url"),
        "captured_at",
        F.col("r")["record_id"].alias("response_id"),
        F.when(resolved, F.col("r")["digest"]).alias("digest"),
        F.when(resolved, merged_headers(F.col("r")["fields"], F.col("fields"))).otherwise(F.col("fields")).alias("headers"),
        "outcome",
    ]
    nowhere = rows.where("not full and (page is null or captured_at is null)").withColumn("r", F.lit(None).cast(found.schema["r"].dataType))
    return found.withColumn("outcome", outcome).select(*columns).unionByName(nowhere.withColumn("outcome", F.lit("no_response")).select(*columns))
