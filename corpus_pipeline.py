"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All stages
except the last preserve their input columns, regardless of column names. Texts are never truncated,
null ids are passed through, and every stage accepts an empty table.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast import cli
from featurecast.llm import (
    boilerplate,
    decontamination,
    jobs,
    near_duplicates,
    packing,
    quality_rules,
)
from featurecast.llm.vocabularies import resolve_tokenizer_path
from featurecast.runtime.scratch import resolve_output_folder
from featurecast.runtime.session import limit_arrow_batches
from featurecast.sources.progress import ProgressTracker
from featurecast.sources.tables import read_table, store, table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or resemble labelled low-quality examples.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batches(spark)
    return quality_rules.drop_low_quality(
        docs, jobs.read_labels(spark, sf_dir, "quality")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat across a source's documents, and recompute ``n_chars``.

    Duplicate documents are counted once, because the next stage needs their text to deduplicate
    them. No rows are dropped. Null texts stay null, and rows without a source form one source.
    """
    cleaned = boilerplate.drop_boilerplate(docs, host="source", copies_count_once=True)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null ids sort last, identical rows collapse to one, and null and empty texts form one group.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's token ids, sequence and offset.

    A null or empty text is packed as just the end-of-document id. Duplicate rows are all packed.
    """
    return packing.pack_pieces(jobs.tokenize_documents(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``<output_dir>/<stage name>``.

    A rerun with the same output directory resumes after the last completed stage. If the input
    files or the tokenizer have changed, it restarts from the first stage.
    """
    output_path = resolve_output_folder(spark, output_dir)
    docs = jobs.read_texts(spark, sf_dir)
    input_paths = [table_path(sf_dir, name) for name in INPUT_TABLES]
    tokenizer_hash = sha256(
        resolve_tokenizer_path(jobs.TOKENIZER).read_bytes()
    ).hexdigest()
    progress = ProgressTracker(spark, output_path, input_paths, settings=tokenizer_hash)
    for name, stage in STAGES:
        if name not in progress.finished:
            store(stage(spark, docs, sf_dir), f"{output_path}/{name}")
            progress.finish(name)
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
