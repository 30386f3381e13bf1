"""Queries that run each operator on a directory of corpus tables, replacing long texts with digests."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shelfsift.llm.corpus import join_on_doc_id, read_corpus_table
from shelfsift.llm.decontamination import find_contamination
from shelfsift.llm.jaccard_join import jaccard_join
from shelfsift.llm.language_id import identify_languages, train_language_model
from shelfsift.llm.licenses import scan_licenses, train_license_model
from shelfsift.llm.line_dedup import dedup_lines
from shelfsift.llm.main_text import extract_main_text
from shelfsift.llm.manifest import proof_digest, verify_documents, write_manifest
from shelfsift.llm.mixing import MixtureConfig, mix
from shelfsift.llm.quality import score_quality
from shelfsift.llm.source_divergence import source_divergences
from shelfsift.llm.substring_dedup import dedup_substrings
from shelfsift.llm.token_store import read_token_store, write_token_store
from shelfsift.workspace import get_job_folder

# Targets the corpus's total token count. Underrepresented domains and languages may be upsampled to two epochs.
STANDARD_MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{index}": "web" if index < 12 else "books" if index < 17 else "papers"
        for index in range(20)
    },
    domain_weights={"web": 0.5, "books": 0.3, "papers": 0.2},
    language_weights={"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15},
    other_weight=0.05,
    max_epochs=2,
)

# DuckDB SQL equivalents of some queries, used to validate results on a single machine.
KEPT_LINES_SQL = (files(__package__) / "sql" / "kept_lines.sql").read_text(
    encoding="utf-8"
)
BENCHMARK_HITS_SQL = (files(__package__) / "sql" / "benchmark_hits.sql").read_text(
    encoding="utf-8"
)
SOURCE_DIVERGENCES_SQL = (
    files(__package__) / "sql" / "source_divergences.sql"
).read_text(encoding="utf-8")
KEPT_WORDS_SQL = (files(__package__) / "sql" / "kept_words.sql").read_text(
    encoding="utf-8"
)


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents")


def line_dedup_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines across documents and report total lines, dropped lines and an output digest per document."""
    deduped = dedup_lines(_read_documents(spark, input_dir), min_chars=20, min_docs=3)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def mixture_draws(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample documents with the standard mixture config and return one row per draw."""
    return mix(_read_documents(spark, input_dir), STANDARD_MIXTURE_CONFIG).draws


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and connected component at a Jaccard threshold of 0.85."""
    return jaccard_join(_read_documents(spark, input_dir), width=4, threshold=0.85)


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and include a digest of the matching item ids."""
    matches = find_contamination(
        _read_documents(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
        10,
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` 25% split from model training."""
    docs = _read_documents(spark, input_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality, using those labelled high-quality and not flagged toxic as the trusted set."""
    docs = _read_documents(spark, input_dir)
    labels = read_corpus_table(spark, input_dir, "labels")
    trusted_ids = (
        labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    return score_quality(
        docs, join_on_doc_id(docs.select("doc_id", "text"), trusted_ids, "left_semi")
    )


def stored_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a token store, read it back, and return each document's start offset, token count and checksum."""
    path = get_job_folder(docs.sparkSession, output_dir, "token_store")
    write_token_store(docs, path)
    stored = read_token_store(docs.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_store_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``stored_tokens`` on all documents."""
    return stored_tokens(_read_documents(spark, input_dir), output_dir)


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the license declared by each document, if any."""
    docs = _read_documents(spark, input_dir)
    return scan_licenses(docs, train_license_model(docs))


def extract_page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text from every page."""
    return extract_main_text(read_corpus_table(spark, input_dir, "pages"))


def source_divergence_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report pairwise source distances and each source's 50 most overrepresented terms, per language."""
    return source_divergences(
        _read_documents(spark, input_dir), min_docs=30, smoothing=5, top_terms=50
    )


def verification_report(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Write a manifest for ``docs`` and verify each row of ``docs_copy`` against it, replacing proofs with digests."""
    verified = verify_documents(docs_copy, write_manifest(docs))
    return verified.withColumn("proof", proof_digest(col("proof"))).withColumnRenamed(
        "proof", "proof_sha256"
    )


def substring_dedup_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's word count, removed word count and a digest of the remaining words.

    A word is removed if it falls within a 50-word window that also occurs in an earlier document.
    """
    deduped = dedup_substrings(_read_documents(spark, input_dir), width=50)
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
