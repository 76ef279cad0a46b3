"""Secrets in texts, with weak candidates confirmed by the other parts of a credential nearby.

Three kinds of span are secrets by themselves: ``assign`` (a value assigned to a name such
as ``password``), ``access`` (access key ids) and ``hex`` (long hexadecimal strings). Three
more are weak and are common in harmless text: ``opaque`` (40 base-64 characters), ``login``
(a value assigned to a name such as ``user``) and ``endpoint`` (a URL). A credential comes
in parts, so a weak span is reported only when its complementary parts stand
within ``SCOPE`` characters of it, found by an interval join of the spans of a text.

Everything runs as Spark SQL expressions. Spark has no function for the places of matches,
so they are summed from the lengths of the matches and of the text between them.
Equal texts are scanned once and joined back to all their documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored

#: Characters within which the parts of one credential are looked for.
SCOPE = 300

#: Kind, pattern, group whose length counts, least length.
BASE_KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
WEAK_KINDS = [
    ("opaque", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("login", r"""((?i:username|user|login|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 2, 3),
    ("endpoint", r"""(?i:https?|postgres(?:ql)?|mysql|redis|mongodb|amqp)://[^\s"'<>]+""", 0, 10),
]
KINDS = BASE_KINDS + WEAK_KINDS
#: The user and password in a URL, up to the sign before its host.
URL_PASSWORD = r"""(?<=://)[^\s"'<>/?#:@]*:[^\s"'<>/?#]+(?=@)"""
#: Which part of a credential a kind can be.
PARTS = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "login": "identifier",
         "endpoint": "endpoint"}
#: The parts that must stand near a weak span.
NEEDED = {"opaque": ["identifier"], "login": ["secret"], "endpoint": ["identifier", "secret"]}


def text_key(text: str = "text") -> Column:
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _lengths(values: Column) -> Column:
    return F.transform(values, F.length)


def matches(documents: DataFrame) -> DataFrame:
    """``text_key, kind, start, end`` of every match that is long enough; ``end`` is exclusive, in characters."""
    likely = reduce(Column.__or__, (F.col("text").rlike(pattern) for _, pattern, _, _ in KINDS[:4]))
    found = documents.where(likely).select(text_key().alias("text_key"), F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(least).alias("least"), F.arrays_zip(
            _lengths(F.split("text", pattern, -1)).alias("gap"),
            _lengths(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("whole"),
            _lengths(F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).alias("counted")).alias("parts"))
        for kind, pattern, group, least in KINDS])).alias("of")
    ).where(F.size("of.parts") > 1).groupBy("text_key", "of.kind").agg(F.first("of").alias("of"))
    rows = found.select("text_key", "kind", F.col("of.least").alias("least"), F.posexplode("of.parts").alias("place", "part"))
    so_far = Window.partitionBy("text_key", "kind").orderBy("place")
    end = F.sum(F.col("part.gap") + F.coalesce("part.whole", F.lit(0))).over(so_far)
    return rows.withColumn("end", end).where(F.col("part.counted") >= F.col("least")).select(
        "text_key", "kind", (F.col("end") - F.col("part.whole")).alias("start"), "end")


def confirmed(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak spans that have their complementary parts within ``scope`` characters."""
    part = F.create_map(*[F.lit(x) for pair in PARTS.items() for x in pair])
    needed = F.create_map(*[x for kind, parts in NEEDED.items() for x in (F.lit(kind), F.array(*map(F.lit, parts)))])
    weak = spans.where(F.col("kind").isin(list(NEEDED))).withColumn("needed", needed[F.col("kind")])
    # Spans meet in stretches of the text as long as the scope; a weak span also looks into those around its own.
    near = spans.select("text_key", part[F.col("kind")].alias("part"), F.col("start").alias("at"), F.col("end").alias("until"),
                        F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))).alias("stretch"))
    return weak.withColumn("stretch", F.explode(F.sequence(
        F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope)))
    ).join(near, ["text_key", "stretch"]).where(
        ((F.col("until") <= F.col("start")) & (F.col("until") >= F.col("start") - scope))
        | ((F.col("at") >= F.col("end")) & (F.col("at") <= F.col("end") + scope))
    ).groupBy("text_key", "kind", "start", "end", "needed").agg(F.collect_set("part").alias("present")).where(
        F.size(F.array_except("needed", "present")) == 0).select("text_key", "kind", "start", "end")


def secret_spans(documents: DataFrame) -> DataFrame:
    """``text_key, kind, start, end`` of every secret and confirmed weak span in the texts of ``documents``."""
    spans = stored(matches(documents), "secret-matches")
    return spans.where(F.col("kind").isin([kind for kind, *_ in BASE_KINDS])).unionByName(confirmed(spans))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every whole text: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists all spans as ``kind:start:end`` by start, then kind, joined by commas;
    ``base_sha256`` is the digest of that list for the first three kinds alone. NULL and
    empty texts have no spans; repeated rows stay; an empty table gives no rows; other
    columns are ignored.
    """
    order = F.array_position(F.array(*[F.lit(kind) for kind, *_ in KINDS]), F.col("kind"))
    by_text = secret_spans(documents).groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("text")))).alias("all"))
    base = F.filter("all", lambda span: span["order"] <= len(BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda span: span["text"]), ","), F.lit(""))

    def count(place: int) -> Column:
        return F.coalesce(F.size(F.filter("all", lambda span: span["order"] == place)), F.lit(0)).cast("long")

    found = by_text.select("text_key", *[count(k + 1).alias(f"n_{kind}") for k, (kind, *_) in enumerate(BASE_KINDS)],
                           F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"))
    return documents.select("doc_id", text_key().alias("text_key")).join(found, "text_key", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind, *_ in BASE_KINDS],
        F.coalesce("base_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping spans are replaced together. A URL that is no confirmed part of a credential stays
    readable, but not the user and password in it.
    """
    by_place = Window.partitionBy("text_key").orderBy("start", "end")
    earlier = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    joined = secret_spans(documents).withColumn(
        "new", F.coalesce(F.col("start") >= earlier, F.lit(True)).cast("int")
    ).withColumn("run", F.sum("new").over(by_place)).groupBy("text_key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    hidden = joined.withColumn("from", F.coalesce(F.lag("end").over(Window.partitionBy("text_key").orderBy("start")), F.lit(0))).groupBy(
        "text_key").agg(F.sort_array(F.collect_list(F.struct("from", "start", "end"))).alias("hidden"))
    text = F.concat(F.array_join(F.transform("hidden", lambda span: F.concat(
        F.substring(F.col("row.text"), span["from"] + 1, span["start"] - span["from"]), F.lit(mark))), ""),
        F.substring(F.col("row.text"), F.element_at("hidden", -1)["end"] + 1, F.length("row.text")))
    text = F.regexp_replace(F.when(F.col("hidden").isNull(), F.col("row.text")).otherwise(text), URL_PASSWORD,
                            mark.replace("\\", r"\\").replace("$", r"\$"))
    return documents.select(text_key().alias("text_key"), F.struct(*documents.columns).alias("row")).join(
        hidden, "text_key", "left").select(*[
            text.alias("text") if name == "text"
            else F.col("row").getField(name).alias(name) for name in documents.columns])


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_table(spark, tables, "documents"))
