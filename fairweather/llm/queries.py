"""Ready-made reports of each corpus operator over ``<folder>/documents.parquet``, with production parameters.

They give sizes and checksums in place of texts and ids, so that two runs are cheap to compare.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from fairweather.llm import cascade, sharding, suffix_dedup
from fairweather.llm.decontamination import LeakThresholds, mark_leaks, read_benchmark
from fairweather.llm.divergence import SourceAudit
from fairweather.llm.documents import read_documents, text_or_empty, split_words
from fairweather.llm.jaccard import JaccardJoin
from fairweather.llm.language import LanguageModel
from fairweather.llm.mixing import Mixture, assign_cyclic_weights
from fairweather.llm.packing import SequencePacker
from fairweather.llm.scratch import materialize
from fairweather.llm.signals import BASE_SIGNALS, compute_text_signals
from fairweather.llm.spelling import spelling_variants
from fairweather.llm.token_files import TokenFiles
from fairweather.llm.tokens import Vocabulary, tokenize, resolve_tokenizer_path
from fairweather.llm.weak_labels import QualityModel
from fairweather.session import new_work_dir

TOKENIZER_FILENAME = "byte_bpe_50k.json"


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards of near-equal byte size. Identical texts share a shard."""
    doc_stats_df = read_documents(spark, folder).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        sharding.text_group_key().alias("group"),
    )
    return sharding.assign_shards(
        materialize(doc_stats_df), 8, col("size"), col("group")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Byte-balanced sharding makes no guarantee about a row's assignment when a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return JaccardJoin(read_documents(spark, folder), percent=80, width=5).components()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, with cyclic source weights 1, 2, 3 and at most three epochs."""
    docs = read_documents(spark, folder)
    plan_df = Mixture(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3
    ).plan()
    sampled_words = col("copies") * col("size")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in packed 1024-token sequences. The end-of-document token id is 0."""
    packer = SequencePacker(
        Vocabulary.load(spark, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=0),
        capacity=1024,
    )
    return packer.pieces(read_documents(spark, folder)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to Huffman-coded token files and read them back. The end-of-document token id is 2."""
    token_files = TokenFiles(spark, new_work_dir(spark, "tokens"))
    token_files.write(
        tokenize(
            read_documents(spark, folder),
            Vocabulary.load(
                spark, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=2
            ),
        )
    )
    return token_files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents, flagged ``held_out``, are excluded from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs = read_documents(spark, folder).withColumn("held_out", fold.eqNullSafe(1))
    model = LanguageModel.train(docs.filter(~col("held_out")))
    return model.predict(docs.select("doc_id", "held_out", "text")).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing all passages of 100 bytes or more that occurred earlier."""
    marked_df = suffix_dedup.mark_repeats(
        read_documents(spark, folder).select("doc_id", "text"), length=100
    )
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + (span["stop"] - span["start"])
    )
    return marked_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        n_removed.cast("bigint").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2(suffix_dedup.retained_bytes(), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good prose and whether it is kept, using a weakly supervised model."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return QualityModel.train(docs).predict(docs).drop("text")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base signals, whether it fails a base rule, and whether it passes the full cascade.

    The base signals are reported for all documents, so the rules reuse those precomputed columns.
    """
    signals = compute_text_signals(col("words"))
    precomputed_signals = replace(signals, **{name: col(name) for name in BASE_SIGNALS})

    def add_base_signals(docs: DataFrame) -> DataFrame:
        words_df = docs.select(
            "doc_id", "text", split_words(text_or_empty()).alias("words")
        )
        return words_df.withColumns(
            {name: getattr(signals, name) for name in BASE_SIGNALS}
        )

    docs = read_documents(spark, folder)
    results_df = cascade.apply_rules(
        add_base_signals(docs),
        cascade.standard_rules(precomputed_signals),
        add_base_signals(cascade.sample_documents(docs)),
    )
    too_short, repeated_phrases = cascade.base_rules(precomputed_signals).values()
    return results_df.select(
        "doc_id",
        *BASE_SIGNALS,
        (too_short | repeated_phrases).alias("base_failed"),
        "kept"
    )


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each repeated word of seven or more letters to a spelling at least ten times as frequent, if there is one."""
    return spelling_variants(
        read_documents(spark, folder), min_length=7, min_count=2, ratio=10
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairwise divergence of same-language sources and each source's ten most overrepresented terms."""
    return SourceAudit(read_documents(spark, folder), min_documents=10).report(limit=10)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document contamination statistics against ``<folder>/benchmark.parquet``.

    A match is ten consecutive words of a benchmark item, or the whole item if it is shorter.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    return mark_leaks(
        docs, read_benchmark(spark, folder), LeakThresholds(length=10, percent=100)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
