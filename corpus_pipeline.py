"""From raw documents to a mixed, tokenised training corpus, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last return
input rows with every column unchanged. Null texts are treated as empty, texts are processed in full, and empty
input produces empty output. See each operator's docstring for tie-breaking and duplicate row handling.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from reelscope.llm import bpe, exact_dedup, jaccard, language, mixing
from reelscope.llm.documents import read_documents, make_temp_column_name
from reelscope.llm.queries import MULTILINGUAL_RANKS, SOURCE_WEIGHTS, TRAINING_RANKS
from reelscope.llm.vocabularies import read_ranks, resolve_vocabulary_path
from reelscope.session import build_session
from reelscope.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts it cannot classify.

    A text is dropped if it has no letters or its top language is less probable than all others combined.
    Noise that scores highly for one language is retained. Documents do not need a label to be retained.
    """
    model = language.fit_languages(
        docs, list(read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS)))
    )
    return language.filter_by_language_score(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (Jaccard threshold 0.75, five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights of 5, 2 and 1, upsampling at most 3x. Repeated documents keep their id."""
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(mixing.with_sizes(docs)), SOURCE_WEIGHTS
    )
    return mixing.resample_documents(docs, mixing.compute_sampling_rates(sources))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with byte-level BPE token ids, plus hashes of the ids and the decoded text.

    Existing `token_ids`, `n_tokens`, `ids_sha256` and `decoded_sha256` columns are overwritten; others are preserved.
    """
    decoded_col = make_temp_column_name()
    encoded = bpe.round_trip(
        docs, read_ranks(resolve_vocabulary_path(TRAINING_RANKS)), decoded_col
    )
    return encoded.withColumn("decoded_sha256", sha2(decoded_col, 256)).drop(
        "text", decoded_col
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="new folder for the tokenised corpus, as Parquet"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
