"""Named queries, each applying one operator with its production settings to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from reelscope.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language,
    licenses,
    mixing,
    quality,
    token_counts,
    token_shards,
    warc,
    whitening,
)
from reelscope.llm.documents import in_fold, read_documents
from reelscope.llm.vocabularies import (
    load_tokenizer,
    read_ranks,
    resolve_vocabulary_path,
)
from reelscope.sources.scratch import materialize, create_scratch_folder

GOOD_QUALITY_SCORE = 0.7
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
WHITENED_COMPONENTS = 16
EMBEDDING_SCALE = 64
EMBEDDING_ZERO_POINT = 1_000_000

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = quality.fit_quality_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return quality.with_quality_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. The cache starts empty."""
    tokenizer = load_tokenizer(resolve_vocabulary_path(COUNTING_TOKENIZER))
    cache_dir = create_scratch_folder(spark, "token-counts")
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir), tokenizer, cache_dir
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses as one SPDX expression, along with the positions of its license notices."""
    return licenses.with_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        (size("licenses") > 0).alias("has_license"),
        col("expression").alias("license"),
        "notices",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, choosing the largest id as the one to keep."""
    return exact_dedup.find_exact_duplicate_groups(
        read_documents(spark, data_dir), keep="largest"
    ).drop("content_hash")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token shards, and read back each document's offset, length and checksum."""
    tokenizer = load_tokenizer(resolve_vocabulary_path(TRAINING_TOKENIZER))
    folder = create_scratch_folder(spark, "token-shards")
    token_shards.write_token_shards(
        read_documents(spark, data_dir), tokenizer, folder, END_OF_DOCUMENT_ID
    )
    tokenized_docs = token_shards.read_token_shards(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.find_near_duplicate_groups(read_documents(spark, data_dir)).drop(
        "content_hash"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = language.fit_languages(
        docs.filter(~held_out),
        list(read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS))),
    )
    return language.with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_documents(spark, data_dir),
        read_ranks(resolve_vocabulary_path(TRAINING_RANKS)),
    )
    return round_tripped.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with source weights of 5, 2 and 1."""
    doc_sizes = materialize(
        mixing.with_sizes(read_documents(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    rates = mixing.compute_sampling_rates(
        mixing.with_round_robin_weights(
            mixing.compute_source_sizes(doc_sizes), SOURCE_WEIGHTS
        )
    )
    sampled_words = (col("size") * col("quota.copies")).alias("taken")
    sampling_plan = mixing.with_copy_counts(doc_sizes, rates)
    return sampling_plan.select(
        "doc_id",
        "size",
        "quota.source_size",
        "quota.target",
        sampled_words,
        "source",
        "quota.copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `pages` as WARC archives, storing duplicates as revisit records, and read the records back."""
    folder = create_scratch_folder(spark, "warc")
    warc.write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    records = warc.resolve_revisits(
        materialize(warc.read_warc(spark, folder, with_payloads=False))
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def _scaled_squared_distance(vectors: DataFrame, count: int, dimensions: int) -> Column:
    """Return the exact squared distance of `x` from the mean of `vectors`, times `count`**2; null on int64 overflow."""
    valid_vectors = vectors.filter(whitening.is_valid_vector(col("x"), dimensions))
    sums = (
        valid_vectors.select(posexplode("x"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    totals = lit([total for _, total in sorted(sums)]).cast("array<long>")
    diffs = zip_with(
        "x",
        totals,
        lambda value, total: try_subtract(try_multiply(value, lit(count)), total),
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise valid `embeddings` and project them onto the top 16 whitened components, fitted on distinct vectors."""
    x = whitening.quantise_vector(
        col("embedding"), EMBEDDING_SCALE, EMBEDDING_ZERO_POINT
    ).alias("x")
    vectors = materialize(
        spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", x)
    )
    distinct_vectors = materialize(vectors.select("x").distinct())
    model = whitening.fit_whitening(distinct_vectors, WHITENED_COMPONENTS, "x")
    with_deviation = vectors.withColumn(
        "deviation",
        _scaled_squared_distance(distinct_vectors, model.count, len(model.centre)),
    )
    coordinates = posexplode("whitened").alias("position", "whitened")
    return (
        whitening.with_whitened_vectors(with_deviation, model, "x")
        .select("vec_id", "deviation", coordinates)
        .select(
            "vec_id",
            (col("position") + 1).alias("component"),
            lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            lit(model.explained.tolist())
            .cast("array<double>")[col("position")]
            .alias("explained"),
            lit(whitening.identity_error(distinct_vectors, model, "x")).alias(
                "identity_error"
            ),
        )
    )
