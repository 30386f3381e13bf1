"""Corpus pipeline: language identification, near-deduplication, decontamination, data mixing and tokenization.

Every stage processes texts without truncation and returns no rows for empty input. The first four stages drop rows with
a null ``doc_id``, deduplicate on ``doc_id`` by keeping the maximum text, and preserve all other columns of any name.
"""

import argparse
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from shelfsift.llm.corpus import deduplicate_by_id, read_corpus_table, exclude_ids
from shelfsift.llm.decontamination import drop_contaminated
from shelfsift.llm.jaccard_join import drop_near_duplicates
from shelfsift.llm.language_id import identify_languages, train_language_model
from shelfsift.llm.mixing import mix
from shelfsift.llm.queries import STANDARD_MIXTURE_CONFIG, stored_tokens
from shelfsift.llm.tokenizing import resolve_vocabulary_path
from shelfsift.session import build_session
from shelfsift.sources.versions import get_latest_output_path, publish
from shelfsift.workspace import create_file, read_file, stage

# Each stage's dependencies besides its input documents: parameters, extra input tables, and the tokenizer.
STAGE_PARAMETERS = {
    "language_id": {"min_score": 0.4},
    "near_duplicates": {"width": 5, "threshold": 0.8},
    "decontamination": {"window_words": 10},
    "mixing": {"recipe": STANDARD_MIXTURE_CONFIG},
}
EXTRA_INPUT_TABLES = {"decontamination": ["benchmark"]}
TOKENIZER_STAGES = ("mixing", "token_store")

# File in each stage's output directory that records its inputs and dependencies as of the start of the stage.
PROVENANCE_FILE = "_MADE_FROM"


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low language confidence in both classifier steps.

    Texts that are null, empty or have no letters are also dropped. Rows with a null ``lang`` are excluded from
    training but still classified.
    """
    docs = deduplicate_by_id(docs)
    predictions = identify_languages(docs, train_language_model(docs))
    return exclude_ids(
        docs,
        predictions.filter(col("score") < STAGE_PARAMETERS["language_id"]["min_score"]),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (word 5-gram Jaccard threshold of 0.8).

    Texts that are null or have no words never match and are kept.
    """
    return drop_near_duplicates(docs, **STAGE_PARAMETERS["near_duplicates"])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Documents and benchmark items that are null or have no words never match, so such documents are kept.
    """
    return drop_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        **STAGE_PARAMETERS["decontamination"],
    )


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mixture config.

    Proportions are measured in tokens, as counted by the token store. A null text, language or source is treated as
    an empty string, and ties are broken by id.
    """
    return mix(docs, **STAGE_PARAMETERS["mixing"]).documents


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, then read it back and return each row's position, length and checksum.

    Duplicate rows are stored separately. A null or empty text is stored as just the EOS token, and other columns are
    not stored.
    """
    return stored_tokens(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", draw_mixture),
    ("token_store", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _fingerprint_table(spark: SparkSession, table: str) -> tuple:
    """Return a table's path, file count, and a hash of its file paths, sizes and mtimes, without opening any file."""
    files = spark.read.format("binaryFile").load(table)
    return (
        table,
        *files.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first(),
    )


def _build_provenance(
    spark: SparkSession, name: str, source: str, input_dir: str
) -> str:
    tables = [
        f"{source}/documents",
        *(f"{input_dir}/{table}" for table in EXTRA_INPUT_TABLES.get(name, ())),
    ]
    vocab_hash = (
        hashlib.sha256(resolve_vocabulary_path().read_bytes()).hexdigest()
        if name in TOKENIZER_STAGES
        else None
    )
    return repr(
        (
            [_fingerprint_table(spark, f"{table}.parquet") for table in tables],
            STAGE_PARAMETERS.get(name),
            vocab_hash,
        )
    )


def build(
    spark: SparkSession, input_dir: str, output_dir: str, resume: bool = True
) -> dict[str, str]:
    """Like ``run``, but publish each stage's result under ``output_dir`` and return the directories by stage name.

    Each directory holds the stage's rows as ``documents.parquet``; the last also holds the ``token_store``. With
    ``resume``, a stage is skipped if it was already published from the same files, parameters and tokenizer. An
    interrupted build therefore loses only the stage in progress, and a changed input reruns the stage that reads it
    and all downstream stages.
    """
    stage_dirs, source = {}, input_dir
    for name, stage_fn in STAGES:
        latest_dir = get_latest_output_path(spark, output_dir, name)
        provenance = _build_provenance(spark, name, source, input_dir)
        if not (
            resume
            and latest_dir
            and read_file(spark, f"{latest_dir}/{PROVENANCE_FILE}") == provenance
        ):
            docs = read_corpus_table(spark, source, "documents")
            with publish(spark, output_dir, name) as stage_dir:
                result_df = (
                    stored_tokens(docs, stage_dir)
                    if stage_fn is store_tokens
                    else stage_fn(spark, docs, input_dir)
                )
                result_df.write.parquet(f"{stage_dir}/documents.parquet")
                create_file(spark, f"{stage_dir}/{PROVENANCE_FILE}", provenance)
        source = stage_dirs[name] = get_latest_output_path(spark, output_dir, name)
    return stage_dirs


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus from the command line and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input-dir",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output-dir", required=True, help="where each stage publishes its result"
    )
    parser.add_argument(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="also repeat finished stages",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, stage_dir in build(spark, **vars(args)).items():
        print(
            name,
            read_corpus_table(spark, stage_dir, "documents").count(),
            stage_dir,
            sep="\t",
        )


if __name__ == "__main__":
    main()
