"""Jobs that run each text operator over its full input table with production settings.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each as ``<name>.parquet``. A job reads only the tables it needs.

Jobs that train a classifier save it under ``<output_dir>/models`` when ``output_dir`` is set.
When ``models_dir`` is set, they load the saved model instead and need no labels.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm import (
    boilerplate,
    chat,
    decontamination,
    impact_index,
    language_id,
    lexical_search,
    licenses,
    near_duplicates,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    token_counts,
    toxicity,
)
from featurecast.llm.model_files import TextModel, load_model, save_model
from featurecast.llm.vocabularies import resolve_tokenizer_path, load_word_pieces
from featurecast.llm.weighted_minhash import Banding
from featurecast.runtime.scratch import materialize
from featurecast.runtime.session import limit_arrow_batches
from featurecast.sources import files
from featurecast.sources.tables import read_table, table_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
MIN_BYTES_PER_CORE = 4 * 2**20


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small to give every core an input split."""
    limit_arrow_batches(spark)
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        files.get_total_size(spark, table_path(data_dir, name))
        < n_cores * MIN_BYTES_PER_CORE
    ):
        return df.repartition(n_cores, df[0])
    return df


def read_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read ``doc_id`` and the ``kind`` column of the labels table, aliased as ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(kind).alias("label")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``, using CRC32 so other tools can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def score_document_toxicity(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of labels for testing."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(0, 5)

    def fit():
        return toxicity.fit_toxicity(
            docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
        )

    model = _load_or_fit(spark, "toxicity", fit, models_dir, output_dir)
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predict_at_threshold(0.5),
        "evidence",
    )


def score_document_quality(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each document's probability of high quality, holding out 20% of labels for testing."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(0, 5)

    def fit():
        labels = read_labels(spark, data_dir, "quality").filter(~held_out)
        return quality_classifier.fit_quality(docs, labels)

    model = _load_or_fit(spark, "quality", fit, models_dir, output_dir)
    scores = quality_classifier.score_quality(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", _predict_at_threshold(0.3)
    )


def strip_page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text, removing menus, footers and notices repeated across its host."""
    pages = read_texts(spark, data_dir, "pages").select(
        F.col("page_id").alias("doc_id"),
        boilerplate.extract_host("url").alias("host"),
        boilerplate.html_to_text("html").alias("text"),
    )
    pages = pages.withColumn("text", boilerplate.decode_entities("text"))
    return boilerplate.split_boilerplate(materialize(pages)).select(
        F.col("page.doc_id").alias("page_id"),
        "page.host",
        "n_lines",
        "n_dropped",
        "text",
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with the spans of the assistant's turns."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences, returning positions and token id checksums."""
    chunks = tokenize_documents(read_texts(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )
    return packing.pack_pieces(chunks, SEQUENCE_TOKENS)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, with ``token_ids`` and their ``ids_crc32``."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's rule statistics and whether it passes the rules and isolation forest."""
    labels = read_labels(spark, data_dir, "quality")
    return quality_rules.evaluate_quality(read_texts(spark, data_dir), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def count_word_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedily matched word pieces, for sizing a training mix."""
    vocabulary = load_word_pieces(resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    return token_counts.count_tokens(read_texts(spark, data_dir), vocabulary)


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(read_texts(spark, data_dir), benchmark)


def identify_document_languages(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each document's language, training on ``lang`` with a third held out for testing."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(1, 3)

    def fit():
        labels = docs.filter(~held_out).selectExpr("doc_id", "lang AS label")
        return language_id.fit_languages(docs, labels)

    model = _load_or_fit(spark, "languages", fit, models_dir, output_dir)
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the redundant copies."""
    banding = Banding.for_threshold(threshold)
    return near_duplicates.find_near_duplicates(
        read_texts(spark, data_dir), banding=banding
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by name or by notice text, allowing slight rewording."""
    return licenses.scan_licenses(read_texts(spark, data_dir))


def search_benchmark_items(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Retrieve the top ``k`` documents per benchmark item by BM25, to review as likely sources."""
    index = impact_index.build_index(read_texts(spark, data_dir))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k)


def collapse_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases repeated four or more times in a row and return each text with them collapsed."""
    return periodic_runs.find_runs(read_texts(spark, data_dir))


def _load_or_fit(
    spark: SparkSession,
    name: str,
    fit: Callable[[], TextModel],
    models_dir: str | None,
    output_dir: str | None,
) -> TextModel:
    if models_dir:
        return load_model(spark, f"{models_dir}/{name}.json")
    model = fit()
    if output_dir:
        save_model(spark, f"{output_dir}/models/{name}.json", model)
    return model


def _predict_at_threshold(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


JOBS = (
    score_document_toxicity,
    score_document_quality,
    strip_page_boilerplate,
    format_chats,
    pack_documents,
    apply_quality_rules,
    count_word_pieces,
    flag_benchmark_leaks,
    identify_document_languages,
    group_near_duplicates,
    scan_document_licenses,
    search_benchmark_items,
    collapse_periodic_runs,
)
