"""Test that each pipeline stage applies its transformation and handles edge-case input."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    junk,
    prose,
    collect_records,
)
from tests.llm.test_packing import group_ids_by_document, make_reference_encoder

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = {
    name: "mine" for name in ("kept", "score", "row", "redacted", "n_secrets", "node")
}
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches(spark):
    """Reset the Arrow batch size so a stage's setting does not leak into other tests."""
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_packs_only_clean_deduplicated_and_redacted_text(spark, tmp_path):
    clean = [prose(n, 60 + 9 * n, n % 2) for n in range(80)]
    # Dummy password, not a real credential.
    with_secret = f"{prose('leak')} password=hunter22 end"
    rejected = [
        clean[3],
        replace_words(clean[40], 5),
        "too short",
        None,
        *map(junk, range(16)),
    ]
    docs = documents(
        spark, [*clean, with_secret, *rejected], lang="xx", source="test", n_chars=0
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encode = make_reference_encoder()
    expected_texts = [*clean, with_secret.replace("hunter22", "[REDACTED]")]
    packed = group_ids_by_document(
        collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    )
    assert packed == {n: [*encode(text), 0] for n, text in enumerate(expected_texts)}


def test_redaction_updates_n_chars_only_for_modified_texts(spark):
    # Dummy token, not a real credential.
    docs = documents(spark, ["é token=abcdef", "plain", None], n_chars=-1)
    rows = collect_records(STAGES["secret_scans"](spark, docs, ""))
    expected = [("é token=[REDACTED]", 18), ("plain", -1), (None, -1)]
    assert [(row["text"], row["n_chars"]) for row in rows] == expected


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_schema_and_clean_rows(spark, name):
    texts = [prose(0, 30_000), *EDGE_CASE_TEXTS, "twice", "twice"]
    docs = documents(
        spark, texts, ids=[*range(len(texts) - 2), None, None], **CONFLICTING_COLUMNS
    )
    docs = docs.withColumn("n_chars", lit(None).cast("long"))
    result_df = STAGES[name](spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    assert collect_records(result_df)[0] == collect_records(docs)[0]


def test_packing_preserves_all_tokens_of_edge_case_long_and_duplicate_rows(spark):
    texts = [prose(0, 30_000), *EDGE_CASE_TEXTS]
    docs = documents(
        spark, [*texts, "twice", "twice"], [*range(len(texts)), None, None]
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("ids", "offset", *CONFLICTING_COLUMNS)}
    )
    *segments, first, second = collect_records(STAGES["packing"](spark, docs, ""))
    encode = make_reference_encoder()
    assert group_ids_by_document(segments) == {
        n: [*encode(text), 0] for n, text in enumerate(texts)
    }
    assert (
        group_ids_by_document([first])
        == group_ids_by_document([second])
        == {None: [*encode("twice"), 0]}
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], **CONFLICTING_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []


@pytest.mark.parametrize("name", STAGES)
def test_stage_splits_large_partition_into_small_arrow_batches(spark, name):
    @arrow_udf("string")
    def check_batch_size(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 1 << 20:
            raise ValueError(f"A batch has {texts.nbytes} bytes.")
        return texts

    docs = documents(spark, [prose(n, 2_000) for n in range(200)]).coalesce(1)
    assert collect_records(
        STAGES[name](spark, docs.withColumn("text", check_batch_size("text")), "")
    )


def test_stage_preserves_session_batch_size(spark):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "3m")
    STAGES["quality_rules"](spark, documents(spark, []), "")
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "3m"


def test_pipeline_does_not_leak_batch_size_config(spark, tmp_path):
    documents(spark, [prose(0)]).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
