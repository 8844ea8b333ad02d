"""Jobs over a folder of corpus tables: ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``.

Each takes (spark, data_dir), reads its whole tables and returns one row per text or finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapforge.llm import decontaminate, html_text, jaccard_join, language_id, line_dedup, mixing, phrases, quality_classifier, quality_rules, simhash, substring_dedup, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Rows kept from training: one fold of the documents, by checksum of doc_id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and the group it is in by links of 75 % similarity."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels outside the held-out third."""
    docs, held = _table(spark, data_dir, "documents"), _held_out(3, 1)
    model = quality_classifier.learn_quality(docs, _table(spark, data_dir, "labels").filter(~held))
    return quality_classifier.score_quality(docs, model).select("doc_id", held.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of sources by target weights takes from each document."""
    return mixing.copies(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the documents outside the held-out quarter."""
    docs, held = _table(spark, data_dir, "documents"), _held_out(4, 2)
    model = language_id.learn_languages(docs.filter(~held))
    return language_id.predict_languages(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether the quality rules keep it."""
    return quality_rules.score_rules(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, exactly or nearly."""
    return decontaminate.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    left = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that an earlier document has, exactly or nearly."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most often."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's first 16 whitened components; a deviation beyond 64 bits is NULL here."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of those within two bits."""
    return simhash.similar_fingerprints(_table(spark, data_dir, "documents"))
