"""Row fingerprinting and deduplication, applied both before and after the shuffle."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from aftercast.functions.columns import max_columns
from aftercast.schemas import INT, LONG

FINGERPRINT_FIELDS = {"long_hash": LONG, "short_hash": INT}


def _hash_inputs(fields: Iterable[StructField], prefix: str = "") -> Iterator[str]:
    """Yield a null flag before each field's value, because Spark's hash functions skip nulls."""
    for field in fields:
        name = f"{prefix}`{field.name}`"
        yield f"isnull({name})"
        yield from (
            _hash_inputs(field.dataType, f"{name}.")
            if isinstance(field.dataType, StructType)
            else [name]
        )


def fingerprint_rows(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select ``keep_cols`` and replace all other columns with two independent hashes, 96 bits in total.

    Even among a trillion distinct rows with the same ``keep_cols`` values, the probability that any two
    collide on both hashes is below one in 100,000.
    """
    hash_args = (
        ", ".join(
            _hash_inputs(field for field in df.schema if field.name not in keep_cols)
        )
        or "0"
    )
    return df.selectExpr(
        *dict.fromkeys(keep_cols),
        f"xxhash64({hash_args}) AS long_hash",
        f"hash({hash_args}) AS short_hash",
    )


def deduplicate_rows(
    df: DataFrame, keep_cols: Sequence[str], derived_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` for each distinct row. Other columns, often long strings, are hashed rather than shuffled.

    Duplicates are also dropped before the shuffle, so a heavily duplicated row does not cause skew.
    ``derived_cols`` are determined by the other columns, so they are taken from any duplicate without being compared.
    """
    keep_cols = list(dict.fromkeys(keep_cols))
    return (
        fingerprint_rows(df, [*keep_cols, *derived_cols])
        .dropDuplicates([*keep_cols, *FINGERPRINT_FIELDS])
        .selectExpr(*keep_cols, *derived_cols)
    )


def compute_content_digest(df: DataFrame) -> str:
    """Return a digest of the rows that is independent of order and file layout. Scans the rows without shuffling them."""
    hash_sums = [f"sum(cast({name} AS decimal(28)))" for name in FINGERPRINT_FIELDS]
    return "_".join(
        map(str, fingerprint_rows(df, []).selectExpr("count(*)", *hash_sums).first())
    )


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``existing_df``. Unlike ``subtract``, shuffles once, after deduplicating."""
    combined_df = df.withColumn("is_known", lit(False)).unionByName(
        existing_df.withColumn("is_known", lit(True))
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(*max_columns("is_known"))
        .filter("NOT is_known")
        .drop("is_known")
    )
