"""Pipeline that filters, deduplicates, decontaminates and encodes raw documents into training tokens.

Each stage consumes the output of the previous one. All but the last return a subset of their input rows unchanged,
preserving all columns. Null text is treated as empty, null and duplicate ids are allowed, duplicate rows are kept once,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from aftercast.llm.byte_bpe import Vocabulary, encode_and_decode
from aftercast.llm.decontamination import drop_contaminated
from aftercast.llm.exact_dedup import drop_exact_duplicates
from aftercast.llm.near_duplicates import drop_near_duplicates
from aftercast.llm.quality import drop_low_quality
from aftercast.llm.queries import BYTE_VOCABULARY, CLEAN, fit_quality_model_from_labels
from aftercast.llm.tables import read_text_table, get_tokenizer_path
from aftercast.sources.scratch import materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as clean by a model trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, fit_quality_model_from_labels(spark, sf_dir), CLEAN)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 digest of its decoded text."""
    encoded_df = encode_and_decode(
        docs, Vocabulary.read(get_tokenizer_path(BYTE_VOCABULARY))
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
