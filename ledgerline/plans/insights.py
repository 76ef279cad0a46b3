"""Scores and suggestions without a fixed answer: unusual amounts and GL-account suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.lookups import broadcast_if_small, convert_currency, unique_entries
from ledgerline.plans.silver import silver_frame
from ledgerline.tables import Lakehouse, checkpoint_root

# Robust z-scores above this are flagged (a common cut-off for median/MAD scores).
ANOMALY_CUTOFF = 3.5
MIN_PEERS = 5
MAD_TO_SIGMA, MEAN_TO_SIGMA = 1.4826, 1.2533


def amount_scores(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Robust z-score of each invoice's USD amount within its (source, vendor) peers.

    score = |amount - median| / (1.4826 * MAD), medians by ``percentile_approx``. Where more than
    half of a vendor's amounts are equal (MAD 0), the mean deviation takes the place of the
    median one. Every row is returned; the score is NULL for rows without a USD amount or vendor, for
    vendors with fewer than five priced invoices and for those whose amounts are all equal. Both
    statistics are grouped aggregations joined back to the invoices, with one row per vendor.
    """
    keys = ["SOURCE_SYSTEM", "VENDOR_ID"]
    amount = F.col("AMOUNT_USD").cast("double")
    checkpoint_root(priced.sparkSession)
    # Per-vendor statistics are checkpointed, so checking their size before the
    # broadcast does not compute them a second time.
    usable = priced.where(F.col("AMOUNT_USD").isNotNull() & F.col("VENDOR_ID").isNotNull())
    stats = usable.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("peer_invoices"),
        F.percentile_approx(amount, 0.5, accuracy).alias("median_usd")).checkpoint()
    with_median = usable.join(broadcast_if_small(stats), keys)
    spread = with_median.groupBy(*keys).agg(
        F.percentile_approx(F.abs(amount - F.col("median_usd")), 0.5, accuracy).alias("mad_usd"),
        F.avg(F.abs(amount - F.col("median_usd"))).alias("mean_deviation")).checkpoint()
    # Both tables hold a row per vendor, so they are joined first and the invoices once.
    scored = priced.join(broadcast_if_small(stats.join(spread, keys)), keys, "left")
    sigma = F.when(F.col("mad_usd") > 0, MAD_TO_SIGMA * F.col("mad_usd")).otherwise(MEAN_TO_SIGMA * F.col("mean_deviation"))
    score = F.when((F.col("peer_invoices") >= MIN_PEERS) & (sigma > 0), F.abs(amount - F.col("median_usd")) / sigma)
    return scored.select(
        "SOURCE_SYSTEM", "INVOICE_ID", "VENDOR_ID", "INVOICE_DATE", "CURRENCY_CODE", "INVOICE_AMOUNT",
        "AMOUNT_USD", "peer_invoices", "median_usd", "mad_usd", score.alias("anomaly_score"),
        F.coalesce(score > ANOMALY_CUTOFF, F.lit(False)).alias("is_anomaly"))


def amount_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How unusual each Silver invoice's amount is for its vendor and source; NULL where that cannot be told."""
    lh = Lakehouse(spark, tables)
    return amount_scores(convert_currency(silver_frame(spark, tables), lh.read("fx_rates")))


TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
VENDOR_WEIGHT, TEXT_WEIGHT, AMOUNT_WEIGHT = 0.4, 0.4, 0.2


def suggest_accounts(silver: DataFrame, accounts: DataFrame, top: int = 3) -> DataFrame:
    """Rank unified accounts for each unmapped (source, GL code) by evidence from mapped invoices.

    Three kinds of evidence, each turned into shares per code and mixed:

    * vendor: a mapped invoice of the same source and vendor votes for its account;
    * text: each description word votes for the accounts of mapped invoices
      that use it, weighted by inverse document frequency;
    * amount: the accounts of mapped invoices of the same source, currency and order of magnitude.

    Everything is aggregated to (code, vendor), (code, word) and (code, magnitude) counts before
    the joins, so no invoice is paired with another.
    """
    lookup = unique_entries(accounts, ["source_system", "gl_account"], ["unified_account", "account_name"]) \
        .withColumnRenamed("source_system", "__system").withColumnRenamed("gl_account", "__code")
    coded = silver.where(F.col("GL_ACCOUNT").isNotNull())
    joined = coded.join(broadcast_if_small(lookup.drop("account_name")),
                        (coded["SOURCE_SYSTEM"] == lookup["__system"])
                        & (coded["GL_ACCOUNT"] == lookup["__code"]), "left")
    mapped = joined.where(F.col("unified_account").isNotNull())
    unmapped = joined.where(F.col("unified_account").isNull()).select(*silver.columns)

    vendor_acct = mapped.groupBy("SOURCE_SYSTEM", "VENDOR_ID", "unified_account").agg(F.count(F.lit(1)).alias("n"))
    vendor_share = vendor_acct.withColumn(
        "p", F.col("n") / F.sum("n").over(Window.partitionBy("SOURCE_SYSTEM", "VENDOR_ID")))
    code_vendor = unmapped.groupBy("SOURCE_SYSTEM", "GL_ACCOUNT", "VENDOR_ID").agg(F.count(F.lit(1)).alias("m"))
    vendor_votes = code_vendor.join(vendor_share, ["SOURCE_SYSTEM", "VENDOR_ID"]) \
        .groupBy("SOURCE_SYSTEM", "GL_ACCOUNT", "unified_account").agg(F.sum(F.col("m") * F.col("p")).alias("v"))

    def sized(df: DataFrame) -> DataFrame:
        size = F.floor(2 * F.log10(F.abs(F.col("INVOICE_AMOUNT").cast("double")) + 1)) * F.signum("INVOICE_AMOUNT")
        return df.where(F.col("INVOICE_AMOUNT").isNotNull()).withColumn("size", size.cast("int"))

    size_keys = ["SOURCE_SYSTEM", "CURRENCY_CODE", "size"]
    size_share = sized(mapped).groupBy(*size_keys, "unified_account").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "p", F.col("n") / F.sum("n").over(Window.partitionBy(*size_keys)))
    amount_votes = sized(unmapped).groupBy(*size_keys, "GL_ACCOUNT").agg(F.count(F.lit(1)).alias("m")).join(size_share, size_keys) \
        .groupBy("SOURCE_SYSTEM", "GL_ACCOUNT", "unified_account").agg(F.sum(F.col("m") * F.col("p")).alias("v"))

    def words(df: DataFrame) -> DataFrame:
        return df.select("*", F.explode(F.array_distinct(
            F.split(F.lower(F.coalesce(F.col("LINE_DESCRIPTION"), F.lit(""))), TOKEN_SPLIT))).alias("word")) \
            .where(F.length("word") >= 3)

    mapped_words = words(mapped)
    docs = mapped.count() or 1
    word_acct = mapped_words.groupBy("word", "unified_account").agg(F.count(F.lit(1)).alias("n"))
    word_share = word_acct.withColumn("df", F.sum("n").over(Window.partitionBy("word"))) \
        .withColumn("p", F.col("n") / F.col("df") * F.log(F.lit(float(docs)) / F.col("df")))
    code_word = words(unmapped).groupBy("SOURCE_SYSTEM", "GL_ACCOUNT", "word").agg(F.count(F.lit(1)).alias("m"))
    text_votes = code_word.join(word_share, "word") \
        .groupBy("SOURCE_SYSTEM", "GL_ACCOUNT", "unified_account").agg(F.sum(F.col("m") * F.col("p")).alias("v"))

    def shares(votes: DataFrame, name: str) -> DataFrame:
        total = F.sum("v").over(Window.partitionBy("SOURCE_SYSTEM", "GL_ACCOUNT"))
        return votes.select("SOURCE_SYSTEM", "GL_ACCOUNT", "unified_account",
                            F.when(total > 0, F.col("v") / total).otherwise(0.0).alias(name))

    combined = shares(vendor_votes, "vendor_evidence").join(
        shares(text_votes, "text_evidence"), ["SOURCE_SYSTEM", "GL_ACCOUNT", "unified_account"], "full_outer").join(
        shares(amount_votes, "amount_evidence"), ["SOURCE_SYSTEM", "GL_ACCOUNT", "unified_account"], "full_outer") \
        .fillna(0.0, ["vendor_evidence", "text_evidence", "amount_evidence"])
    score = VENDOR_WEIGHT * F.col("vendor_evidence") + TEXT_WEIGHT * F.col("text_evidence") + AMOUNT_WEIGHT * F.col("amount_evidence")
    volume = unmapped.groupBy("SOURCE_SYSTEM", "GL_ACCOUNT").agg(F.count(F.lit(1)).alias("invoices"))
    names = lookup.select("unified_account", "account_name").dropDuplicates(["unified_account"])
    w = Window.partitionBy("SOURCE_SYSTEM", "GL_ACCOUNT").orderBy(F.col("score").desc(), F.col("unified_account"))
    ranked = combined.withColumn("score", score).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(volume, ["SOURCE_SYSTEM", "GL_ACCOUNT"]).join(broadcast_if_small(names), "unified_account", "left") \
        .select("SOURCE_SYSTEM", "GL_ACCOUNT", F.col("rank").cast("int"),
                F.col("unified_account").alias("SUGGESTED_ACCOUNT"), F.col("account_name").alias("ACCOUNT_NAME"),
                "score", "vendor_evidence", "text_evidence", "amount_evidence", "invoices")


def gl_account_suggestion(spark: SparkSession, tables: str) -> DataFrame:
    """Up to three suggested unified accounts for each GL code missing from the cross-reference."""
    lh = Lakehouse(spark, tables)
    return suggest_accounts(silver_frame(spark, tables), lh.read("gl_account_map"))
