"""End-to-end query tests on a sample corpus, checked against reference results and labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from formtide.llm import queries
from formtide.llm.byte_bpe import read_ranks
from formtide.llm.packing import SequenceLimits
from formtide.llm.token_cache import find_tokenizer_file
from tests.llm import test_byte_bpe, test_packing
from tests.llm.support import collect_records
from tests.llm.test_collocations import reference_ranking
from tests.llm.test_compression_bands import reference_statistics
from tests.llm.test_jaccard_join import reference_classes
from tests.llm.test_minhash import reference_components
from tests.llm.test_neighbours import brute_force_knn, collect_neighbours
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_whitening import assert_matches_reference_whitening
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_url_verdicts(spark, folder):
    rows = collect_records(queries.url_verdicts(spark, folder), "page_id")
    assert len(rows) == pq.read_metadata(f"{folder}/pages.parquet").num_rows
    verdict_by_rule = {str(rule): rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        template_verdict = "block" if row["purity"] < 0.5 else "allow"
        assert row["verdict"] == verdict_by_rule.get(row["rule"], template_verdict)


def test_similarity_classes(spark, folder, texts):
    assert collect_records(
        queries.similarity_classes(spark, folder)
    ) == reference_classes(texts)


def test_language_model_scores(spark, folder):
    rows = collect_records(queries.language_model_scores(spark, folder))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0) for row in rows
    )
    train_tokens = sum(row["n_tokens"] for row in rows if not row["held_out"])
    assert {row["train_tokens"] for row in rows} == {train_tokens}
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_document_shards(spark, folder, texts):
    rows = collect_records(queries.document_shards(spark, folder))
    expected = [(len(text.encode()) + 1, zlib.crc32(text.encode())) for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == expected
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {8}
    assert_contiguous_slots(rows)


def test_quality_rule_verdicts(spark, folder, texts):
    for text, row in zip(
        texts,
        collect_records(queries.quality_rule_verdicts(spark, folder)),
        strict=True,
    ):
        assert reference_statistics(text).items() <= row.items()


def test_nearest_embeddings(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    expected = brute_force_knn(points, range(0, len(points), 100), 10)
    actual = collect_neighbours(queries.nearest_embeddings(spark, folder))
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.9 * len(expected)


def test_quality_scores(spark, folder):
    rows = collect_records(queries.quality_scores(spark, folder))
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert (
        np.mean([rows[label["doc_id"]]["kept"] == label["quality"] for label in labels])
        >= 0.97
    )


def test_token_round_trip(spark, folder, texts):
    encode = test_byte_bpe.make_tiktoken_encoder(
        read_ranks(find_tokenizer_file(queries.BPE_RANKS_FILE))
    )
    for text, row in zip(
        texts, collect_records(queries.token_round_trip(spark, folder)), strict=True
    ):
        ids = encode(text)
        assert list(row.values())[1:] == [
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        ]


def test_packed_pieces(spark, folder, texts):
    pieces = collect_records(queries.packed_pieces(spark, folder))
    encode = test_packing.make_reference_encoder()
    ids_by_doc = [np.array([*encode(text), 0], "<u4") for text in texts]
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(token_ids)
    test_packing.assert_within_limits(pieces, SequenceLimits())
    assert sum(piece["length"] for piece in pieces) == sum(map(len, ids_by_doc))
    assert sum(map(len, ids_by_doc)) > 0.97 * 1024 * len(
        {piece["sequence_id"] for piece in pieces}
    )


def test_secret_findings(spark, folder, texts):
    for text, row in zip(
        texts, collect_records(queries.secret_findings(spark, folder)), strict=True
    ):
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        counts = [formatted_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert list(row.values())[1:] == [
            *counts,
            sha256(formatted_spans),
            formatted_spans,
        ]


def test_near_copy_components(spark, folder, texts):
    assert collect_records(
        queries.near_copy_components(spark, folder)
    ) == reference_components(texts)


def test_whitened_embeddings(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    rows = collect_records(
        queries.whitened_embeddings(spark, folder), "vec_id", "component"
    )
    assert_matches_reference_whitening(rows, table["embedding"].to_pylist())


def test_top_collocations(spark, sample_data):
    folder = sample_data / "sf0.01"
    table = pq.read_table(folder / "documents.parquet").to_pydict()
    expected = reference_ranking(zip(table["lang"], table["text"]))
    assert (
        expected
        and to_sorted_tuples(queries.top_collocations(spark, str(folder))) == expected
    )
