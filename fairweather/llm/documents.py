"""Schema of the documents table and helpers shared by all corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

from fairweather.operators.joins import lookup
from fairweather.sources.datasets import dataset_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_DOC_ID = 2**63 - 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/documents.parquet``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        dataset_path(folder, "documents")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def document_key_columns() -> list[Column]:
    """Return ``id_key`` and ``text_key``, which identify and order documents even with null or duplicate ids.

    Rows with the same id are distinguished by a 32-bit checksum of their text. Any number of rows may have a null id,
    so a second hash assigns each a surrogate from the 2**32 highest ids, which makes them sort last.
    """
    surrogate_id = _MAX_DOC_ID - shiftrightunsigned(xxhash64(text_or_empty()), 32)
    return [
        coalesce(col("doc_id").cast("bigint"), surrogate_id).alias("id_key"),
        crc32(text_or_empty().cast("binary")).alias("text_key"),
    ]


def deduplicate_by_key(
    df: DataFrame, duplicate_keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep one row per key, shuffling only the rows whose key is in the materialized ``duplicate_keys``."""
    if duplicate_keys.isEmpty():
        return df
    unique_df, duplicates_df = (
        lookup(df, duplicate_keys, key_columns, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates(list(key_columns)))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number strictly between 0 and 1 that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it in every lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def nest_document() -> Column:
    """Nest all columns in a ``document`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("document")


def unnest_document(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the struct from ``nest_document`` and add ``extra_columns``, replacing any columns of the same name."""
    field_names = df.schema["document"].dataType.names
    columns = {
        name.lower() if name.lower() in extra_columns else name: col("document")[name]
        for name in field_names
    } | extra_columns
    return df.select(*(value.alias(name) for name, value in columns.items()))
