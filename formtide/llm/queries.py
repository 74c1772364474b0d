"""Queries that run each operator with production settings on a full table in a data directory.

Large operator outputs are reduced to digests to keep the results compact.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    zip_with,
)

from formtide.llm.byte_bpe import encode_and_decode, read_ranks
from formtide.llm.collocations import frequent_phrases, rank_collocations
from formtide.llm.compression_bands import apply_quality_rules
from formtide.llm.jaccard_join import jaccard_join
from formtide.llm.language_model import train_language_model
from formtide.llm.minhash import minhash_components
from formtide.llm.neighbours import build_index, search_index
from formtide.llm.packing import assign_sequences, tokenize_and_chunk
from formtide.llm.page_labels import label_pages
from formtide.llm.quality_classifier import fit_quality_classifier
from formtide.llm.secret_scan import BASE_RULES, find_secrets
from formtide.llm.sharding import Shard, ShardTree, assign_shards
from formtide.llm.shingles import SimilarityConfig
from formtide.llm.tasks import to_utf8_bytes
from formtide.llm.token_cache import find_tokenizer_file
from formtide.llm.url_rules import UrlRule
from formtide.llm.url_templates import judge_urls
from formtide.llm.whitening import fit_whitening, is_valid_vector
from formtide.workspace import leaves_one_stage, materialize, release_stages

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

N_FOLDS = 10
QUERY_STRIDE = 100
PRUNING_FACTOR = 2.0
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(width=4, threshold=0.8, ignores_case=True)
GRID_STEPS, N_COMPONENTS = 256, 4

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"

SHARDS = ShardTree.balanced(regions=2, racks_per_region=2, shards_per_rack=2)
EXPANDED_SHARDS = SHARDS.grown([Shard(8, "region-0", "rack-0")])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the purity of its URL template."""
    return judge_urls(label_pages(read_table(spark, data_dir, "pages")), URL_RULES)


@leaves_one_stage
def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count."""
    return jaccard_join(_read_texts(spark, data_dir)).classes()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on nine of ten folds, and score all documents."""
    fold = crc32(to_utf8_bytes(col("doc_id").cast("string"))) % N_FOLDS
    docs = _read_texts(spark, data_dir).withColumn("held_out", fold == 0)
    model = train_language_model(docs.where(~col("held_out")))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards, and report its shard after adding a ninth."""
    doc_stats = _read_texts(spark, data_dir).select(
        "doc_id",
        (octet_length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(doc_stats, SHARDS).select(
        *doc_stats.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        EXPANDED_SHARDS.shard_of(col("doc_id")).alias("grown_shard"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression metrics and quality rule result."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return search_index(build_index(vectors), queries, factor=PRUNING_FACTOR)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on weak labels, and score all documents."""
    docs = _read_texts(spark, data_dir)
    return fit_quality_classifier(docs).score(docs).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    ranks = read_ranks(find_tokenizer_file(BPE_RANKS_FILE))
    return encode_and_decode(_read_texts(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences, and return each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        _read_texts(spark, data_dir), find_tokenizer_file(PACKING_TOKENIZER_FILE)
    )
    checksum = crc32("ids").alias("ids_crc32")
    projected = chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "loss_tokens"
    )
    return assign_sequences(projected).select(
        *projected.columns[:-1], "sequence_id", "offset", "loss_tokens"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of secrets in each document, without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", spans)

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, marking the minimum id of each as kept."""
    return minhash_components(_read_texts(spark, data_dir), NEAR_DUPLICATE_SIMILARITY)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings, fit on the distinct vectors, and whiten all along the top components.

    ``deviation`` is the squared distance from the mean times n squared, which is an exact integer.
    It is null if it overflows a signed 64-bit integer.
    """
    embedding = col("embedding").cast("array<double>")
    quantised = transform(embedding, lambda value: floor(GRID_STEPS * value)).alias("x")
    valid_embeddings = read_table(spark, data_dir, "embeddings").where(
        is_valid_vector(embedding)
    )
    vectors = valid_embeddings.select("vec_id", quantised)
    distinct = materialize(vectors.select("x").distinct())
    model = fit_whitening(distinct, N_COMPONENTS, vector_col="x")
    has_model_dim = size("x") == len(model.mean)
    deviation = _compute_squared_deviation(
        distinct.where(has_model_dim), model.n_vectors
    )
    identity_error = model.identity_error(distinct, vector_col="x")
    release_stages(distinct)

    whitened = model.apply(
        vectors.where(has_model_dim).withColumn("deviation", deviation), "x"
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n_vectors).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained()), col("pos")).alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with the counts used to score them."""
    phrases = frequent_phrases(read_table(spark, data_dir, "documents"))
    ranked = rank_collocations(phrases)
    release_stages(phrases)
    count_exprs = (
        "count as a",
        "left_count as l",
        "right_count as r",
        "lang_words as n",
    )
    return ranked.selectExpr(
        "lang", "bigint(rank) as rank", "phrase", *count_exprs, "score"
    )


def _compute_squared_deviation(vectors: DataFrame, n_vectors: int) -> Column:
    """Return the exact squared distance between ``n_vectors * x`` and the per-dimension sums."""
    exact_type = "decimal(38, 0)"
    dim_totals = (
        vectors.select(posexplode("x"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast(exact_type)))
    )
    sums = lit([str(total) for _, total in sorted(dim_totals.collect())]).cast(
        f"array<{exact_type}>"
    )
    diffs = zip_with(
        "x", sums, lambda x, s: (x.cast(exact_type) * n_vectors - s).try_cast("long")
    )
    zero = lit(0).cast("long")
    return aggregate(
        diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
