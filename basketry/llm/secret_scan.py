"""Secret scan over the history of many files, with a ledger of scanned contents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.scratch import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters.

    A changed rule needs a new `version`, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


#: Assigned passwords and keys, cloud access keys and long hexadecimal runs, in the order that spans at one place take.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Numbers or characters handled at a time within one text.
BLOCK = 512

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value, which is worked out once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _before(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all before it joined (a sum or a maximum, say), beginning with 0.

    Spark copies an array whenever it grows by an item, so numbers are joined in
    blocks first and the blocks after that; a text with very many matches costs
    little more for each.
    """

    def running(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, start, lambda s, n: F.struct(join(s["at"], n).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")))

    def joined(blocks: Column) -> Column:
        starts = running(F.transform(blocks, lambda b: b["at"]))["all"]
        return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.transform(b["all"], lambda n: join(start, n))))

    def in_blocks(all_numbers: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(BLOCK))
        return _once(F.transform(first, lambda i: running(F.slice(all_numbers, i, BLOCK))), joined)

    return _once(numbers, in_blocks)


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive) of the rule's leftmost matches that don't overlap, in characters."""
    pattern = F.lit(rule.pattern)
    whole, value = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("match"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def sizes(part: Column) -> Column:
        return F.struct(*[F.coalesce(F.length(part[c]), F.lit(0)).alias(c) for c in ("gap", "match", "value")])

    def placed(found: Column) -> Column:
        before = _before(F.transform(found, lambda p: p["gap"] + p["match"]), lambda a, b: a + b)
        spans = F.zip_with(found, before, lambda p, at: F.struct((at + p["gap"]).alias("start"), (at + p["gap"] + p["match"]).alias("end"), p["value"].alias("size")))
        return F.transform(F.filter(spans, lambda s: s["size"] >= rule.least), lambda s: F.struct(s["start"], s["end"]))

    return F.when(text.rlike(rule.pattern), _once(F.transform(parts, sizes), placed)).otherwise(none)


def scan_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan contents that the ledger doesn't have under the rules' present versions.

    `versions` needs text, one row for each version of each file.  Equal texts
    are one blob, named by its SHA-256, and are scanned once; a null text is the
    empty blob.  `ledger` is what earlier calls returned.  Returns the rows to
    add to it: (blob, kind, version, spans), one for each blob and rule that
    was scanned, without spans where nothing was found.
    """
    text = F.coalesce(versions["text"], F.lit(""))
    named = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    if ledger is None:
        blobs = named.groupBy("blob").agg(F.first("text").alias("text")).withColumn("seen", F.array().cast("array<string>"))
    else:
        done = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
        asked = named.select("blob").distinct().join(done, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        # Spark broadcasts these hashes while they are few, and then moves no text that is known.
        fresh = stored(asked.where(~F.forall(F.array(*[F.lit(f"{r.kind}:{r.version}") for r in rules]), lambda r: F.array_contains("seen", r))), "unseen-blobs")
        blobs = named.join(fresh, "blob").groupBy("blob").agg(F.first("text").alias("text"), F.first("seen").alias("seen"))
    found = F.array(
        *[
            F.when(
                ~F.array_contains("seen", f"{r.kind}:{r.version}"),
                F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("text"), r).alias("spans")),
            )
            for r in rules
        ]
    )
    return blobs.select("blob", F.explode(F.array_compact(found)).alias("f")).select("blob", "f.kind", "f.version", "f.spans")


def find_secrets(versions: DataFrame, key: str, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Find the secrets of every version of every file.

    `versions` needs text and the column `key`, which names a version; other
    columns are ignored.  Returns the findings and the grown ledger.  Findings
    have one row per input row: `key`, and spans, an array of (start, kind,
    end) in the order of start, then of the rules; it is empty where nothing was
    found.  Positions count characters, the end is exclusive, and spans of
    different kinds may overlap.  Null keys are kept, and so are repeated rows.
    """
    new = stored(scan_blobs(versions, ledger, rules), "secret-ledger")
    grown = new if ledger is None else ledger.select("blob", "kind", "version", "spans").unionByName(new)
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind}:{r.version}"), F.lit(i))])[F.concat_ws(":", "kind", "version")]
    each = grown.where(F.size("spans") > 0).withColumn("rank", rank).where("rank is not null").select("blob", F.explode("spans").alias("s"), "rank", "kind")
    each = each.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("s.start", "rank", "s.end", "kind"))).alias("all"))
    spans = F.transform("all", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    by_blob = stored(each.select("blob", spans.alias("spans")), "secret-spans")
    named = versions.select(F.col(key).alias("version_key"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    found = named.join(by_blob, "blob", "left").select(F.col("version_key").alias(key), F.coalesce("spans", F.array().cast(by_blob.schema["spans"].dataType)).alias("spans"))
    return found, grown


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by `mask`; `spans` go by start."""

    def gaps(found: Column) -> Column:
        """What lies before each run of spans, and after the last."""
        ends = _before(F.transform(found, lambda s: s["end"]), F.greatest)
        between = F.zip_with(found, ends, lambda s, at: F.struct(at.alias("start"), s["start"].alias("end"), (s["start"] >= at).alias("apart")))
        last = F.struct(F.array_max(F.transform(found, lambda s: s["end"])).alias("start"), F.length(text).alias("end"), F.lit(True).alias("apart"))
        return F.filter(F.concat(between, F.array(last)), lambda g: g["apart"])

    def cut(pieces: Column) -> Column:
        """The gaps' characters, each looked up in the pieces that it touches."""

        def characters(gap: Column) -> Column:
            first = F.floor(gap["start"] / BLOCK).cast("int")
            touched = F.slice(pieces, first + 1, F.ceil(gap["end"] / BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(touched, ""), gap["start"] - first * BLOCK + 1, gap["end"] - gap["start"])

        return F.array_join(F.transform(gaps(spans), characters), mask)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _once(pieces, cut)).otherwise(text)
