"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Each result is
materialized as Parquet, so losing an executor never recomputes an earlier stage, and is released
once the next result is written. All stages except the last preserve their input columns, regardless
of column names, and empty input produces empty output.

Text is sent to Python workers in small Arrow batches, unless the session already sets a batch size.
Spark reads that setting at execution time, so a stage called directly leaves it set on the session,
whereas ``run`` restores the original configuration.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from formtide.llm.compression_bands import apply_quality_rules
from formtide.llm.jaccard_join import drop_near_duplicates
from formtide.llm.packing import assign_sequences, tokenize_and_chunk
from formtide.llm.quality_classifier import fit_quality_classifier
from formtide.llm.queries import PACKING_TOKENIZER_FILE, read_table
from formtide.llm.secret_scan import redact_secrets
from formtide.llm.token_cache import find_tokenizer_file
from formtide.session import temporary_settings
from formtide.workspace import leaves_one_stage, release_stages

# Spark's default is 64 MB. Each task holds several off-heap copies of a batch, and the executor
# and its Python workers retain much of that memory through all later stages.
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_MAX_BATCH_BYTES = "512k"


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and incompressible texts, including null and empty ones.

    Long texts are not truncated, limits are inclusive, and duplicate rows get the same result.
    """
    _set_max_batch_bytes(spark)
    return apply_quality_rules(_nest_input_columns(docs)).where("kept").select("row.*")


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the input, then drop rejected texts and texts without words.

    Long texts are not truncated, a score of 0.5 passes, and duplicate rows get the same result.
    """
    _set_max_batch_bytes(spark)
    return (
        fit_quality_classifier(docs)
        .score(_nest_input_columns(docs))
        .where("kept")
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each group and all rows without an id.

    Long texts are not truncated, the similarity threshold is inclusive, and null and empty texts
    count as duplicates of each other. Only one row is kept per id.
    """
    _set_max_batch_bytes(spark)
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update ``n_chars``, leaving other rows unchanged.

    No rows are dropped, including duplicates and null or empty texts. Long texts are scanned in
    full in linear time, and overlapping secrets share one placeholder.
    """
    _set_max_batch_bytes(spark)
    redacted_row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", n_chars)
    row = when(col("n_secrets") > 0, redacted_row).otherwise(col("row"))
    return (
        redact_secrets(_nest_input_columns(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ``ids`` and sequence position.

    Null and empty texts become one EOS token. Long texts are split into as many chunks as needed,
    and duplicate rows are each packed. Ties between chunks are broken by length, then by hash.
    """
    _set_max_batch_bytes(spark)
    return assign_sequences(
        tokenize_and_chunk(docs, find_tokenizer_file(PACKING_TOKENIZER_FILE))
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_rule_abiding),
    ("quality_classifier", keep_high_quality),
    ("jaccard_join", keep_one_of_each),
    ("secret_scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_settings(
        spark, {_MAX_BATCH_BYTES_CONF: _get_max_batch_bytes(spark)}
    ):
        for _, stage in STAGES:
            stage_output = leaves_one_stage(stage)(spark, docs, sf_dir)
            release_stages(docs)
            docs = stage_output
    return docs


def _get_max_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(_MAX_BATCH_BYTES_CONF, None) or _DEFAULT_MAX_BATCH_BYTES


def _set_max_batch_bytes(spark: SparkSession) -> None:
    spark.conf.set(_MAX_BATCH_BYTES_CONF, _get_max_batch_bytes(spark))


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that operator output columns cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")
