"""The corpus operators bound to a folder of tables: ``fn(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import decontamination, html_text, licenses, packing, quality, repeats, sharding, simhash, url_templates, whitening
from vidpulse.llm.tables import read_table

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text measures and whether the quality rules keep it."""
    return quality.judge_documents(read_table(spark, root, "documents")).select(
        "doc_id", "_quality.n_words", "_quality.word_chars", "_quality.n_symbols", "_quality.n_dup_lines",
        "_quality.n_repeat_words", "_quality.base_failed", "_quality.kept")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Each license a document names, with how much of its notice was found."""
    notices = spark.createDataFrame(licenses.NOTICES, "license string, family string, notice string")
    return licenses.scan_licenses(read_table(spark, root, "documents"), notices).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), packing.default_ranks())


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal bytes."""
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return sharding.shard_by_bytes(read_table(spark, root, "documents")).select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's verdict by the url rules or by its host's path templates,
    learnt from the labels of the documents that the pages show. A page's path
    ends in the number of its document."""
    pages, labels = read_table(spark, root, "pages"), read_table(spark, root, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    number = F.regexp_extract(url_templates.url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1).try_cast("long")
    known = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", bad.alias("bad"))
    return url_templates.judge_urls(pages, known, URL_RULES).select(
        "page_id", "_url.host", "_url.path", "_url.rule", "_url.verdict", "_url.template")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many of each document's words lie in passages of the benchmark, and
    how many more items it holds with words added, left out or moved."""
    docs, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = decontamination.with_contamination(docs, items, slack=3)
    names = F.coalesce("_hits.items", F.array().cast("array<string>"))
    return found.select("doc_id", F.size(decontamination.plain_words(F.col("text"))).cast("long").alias("n_words"),
                        F.coalesce("_hits.n_hit", F.lit(0)).alias("n_hit"), F.size(names).cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.coalesce("_hits.n_hit", F.lit(0)) > 0).alias("contaminated"),
                        F.coalesce(F.size("_hits.near_items"), F.lit(0)).cast("long").alias("n_near_items"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the eight main components, one row each, with its
    exact squared distance from the mean. Entries become whole numbers first,
    in steps of 1/1024, so that sums over any number of rows are exact."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    vectors = read_table(spark, root, "embeddings").filter(whitening.usable(F.col("embedding"))).select("vec_id", steps.alias("x"))
    model = whitening.fit(vectors, "x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = F.array(*[F.lit(int(round(s * model.n))).cast("long") for s in model.mean])
    apart = F.zip_with("x", sums, lambda x, s: F.lit(model.n).cast("decimal(38,0)") * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b * b).cast("decimal(38,0)"))
    found = vectors.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode(whitening.whitened(model, F.col("x").cast("array<double>"))))
    share = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return found.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                        F.col("col").alias("whitened"), F.get(share, "pos").alias("explained"), F.lit(model.error).alias("identity_error"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more
    that documents with smaller ids have as well."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.without_repeats(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
