"""Queries that run each operator on its full input table in a data directory and report one row per input row."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    when,
)

from aftercast.llm.byte_bpe import Vocabulary, encode_and_decode
from aftercast.llm.decontamination import find_contamination
from aftercast.llm.exact_dedup import find_exact_duplicates
from aftercast.llm.near_duplicates import find_near_duplicates
from aftercast.llm.quality import (
    SAMPLE_ROWS,
    QualityModel,
    fit_quality_model,
    grade_documents,
)
from aftercast.llm.substring_dedup import remove_repeated_strings
from aftercast.llm.tables import read_text_table, get_tokenizer_path
from aftercast.llm.texts import text_or_empty
from aftercast.llm.token_counts import count_tokens
from aftercast.llm.url_filter import filter_urls, extract_page_links, build_rule_table
from aftercast.llm.warc import read_warc, resolve_revisits, write_warc
from aftercast.sources.scratch import materialise, create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

ALLOW_RULES = ("com/", "www.example.com/en/")
BLOCK_RULES = ("example.com/en/", "net/es/", "net/fr/")

# Evidence of abuse accumulates without bound, so ABUSIVE must be an end grade: middle grades have bounded score ranges.
ABUSIVE, JUNK, CLEAN = GRADES = range(3)

# Reference SQL for the verdicts of pages that have no aliases.
URL_RULE_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT unnest({list(ALLOW_RULES)}) AS rule, 'allow' AS verdict
    UNION ALL SELECT unnest({list(BLOCK_RULES)}), 'block'
), parts AS (
    SELECT row_number() OVER () AS number, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, rule[strpos(rule, '/'):])
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC, rules.verdict) = 1
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def url_verdicts(
    spark: SparkSession, data_dir: str, *, redirects: str | None = None
) -> DataFrame:
    """Return an allow or block verdict for each page, based on the rules matching its URL or its aliases.

    Aliases come from the pages themselves and from the ``url`` and ``target`` pairs in the Parquet table ``redirects``.
    """
    pages = read_text_table(spark, data_dir, "pages")
    links = extract_page_links(pages)
    if redirects:
        links = links.union(spark.read.schema(links.schema).parquet(redirects))
    return filter_urls(pages, build_rule_table(spark, ALLOW_RULES, BLOCK_RULES), links)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded text."""
    vocabulary = Vocabulary.read(get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_and_decode(
        read_text_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained for that group."""
    return find_exact_duplicates(read_text_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    token_limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's size in bytes and SentencePiece tokens, and whether it exceeds ``token_limit``."""
    token_counts = count_tokens(
        read_text_table(spark, data_dir, "documents"),
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > token_limit).alias("over_limit"),
    )


def fit_quality_model_from_labels(
    spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit a model on the labels mapped to three grades: abusive (regardless of quality), non-toxic junk and clean."""
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(toxic == 1, ABUSIVE)
        .when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    ratings = read_text_table(spark, data_dir, "labels").withColumn("grade", grade)
    return fit_quality_model(
        read_text_table(spark, data_dir, "documents"), ratings, len(GRADES), sample_rows
    )


def quality_grades(
    spark: SparkSession, data_dir: str, *, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each document's expected grade and probability of being clean, trained on up to ``sample_rows`` labels."""
    model = fit_quality_model_from_labels(spark, data_dir, sample_rows)
    graded = grade_documents(
        read_text_table(spark, data_dir, "documents"), model, CLEAN
    )
    return graded.select("doc_id", "kept", "expected_grade", "tail_probability")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and by which one."""
    return find_contamination(
        *(read_text_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 400-byte substrings, with a digest of the remaining bytes."""
    return remove_repeated_strings(
        read_text_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, archive: str | None = None
) -> DataFrame:
    """Write the pages to WARC files and read their records back. Set ``archive`` to a new folder to keep the files."""
    archive = archive or f"{create_scratch_folder(spark)}/archive"
    write_warc(read_text_table(spark, data_dir, "pages"), archive)
    records = resolve_revisits(materialise(read_warc(spark, archive).drop("payload")))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents directly linked to it."""
    return find_near_duplicates(read_text_table(spark, data_dir, "documents"))


QUERIES = {
    query.__name__: query
    for query in (
        url_verdicts,
        byte_pair_round_trip,
        exact_duplicate_groups,
        document_token_counts,
        quality_grades,
        benchmark_leaks,
        repeated_string_removal,
        warc_round_trip,
        near_duplicate_links,
    )
}
