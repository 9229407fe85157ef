"""The corpus jobs, each a function of (spark, folder that holds the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveprep.llm import decontaminate, filter_audit, language, licenses, line_dedup, mixing, near_duplicates, repeated_passages, search, toxicity, url_filter


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document: ``doc_id, class_id, class_size``."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with only the first occurrence of each group of similar lines."""
    return line_dedup.dedup_lines(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from, as count and digest."""
    found = decontaminate.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def _remainder(by: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % by


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document's text, learned from three quarters of the labelled documents; ``held_out`` marks the others."""
    docs = table(spark, root, "documents")
    model = language.train(docs.where(_remainder(4) != 2))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled documents; ``held_out`` marks the others."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, root, "labels").where(_remainder(5) != 0))
    return toxicity.score(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for every hundredth document, whose whole text is the query."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    queries = docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    return search.search(search.build_index(docs), queries)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The appearances of all documents in a mix that uses no source more than twice for one pass through the largest."""
    docs = table(spark, root, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "epoch", "place")


#: Sections of the crawl that are wanted or unwanted.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every license statement in the documents, with its place and how its wording differs from the known one."""
    return licenses.find_licenses(table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order."""
    return filter_audit.audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those inside any string of 200 bytes that also begins elsewhere, and a digest of the rest."""
    cut = repeated_passages.cut_repeats(table(spark, root, "documents").select("doc_id", "text"), keep_first=False)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
