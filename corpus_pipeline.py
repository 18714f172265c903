"""Five-stage pipeline that turns raw documents into packed training sequences using ``fairweather.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of the documents table. Extra columns are dropped regardless of their name. Texts are never
truncated, and every stage accepts an empty DataFrame.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from fairweather.llm.documents import DOCUMENT_COLUMNS, read_documents
from fairweather.llm.jaccard import JaccardJoin
from fairweather.llm.language import LanguageModel
from fairweather.llm.mixing import Mixture, assign_cyclic_weights
from fairweather.llm.packing import SequencePacker
from fairweather.llm.queries import TOKENIZER_FILENAME
from fairweather.llm.scratch import load_or_compute
from fairweather.llm.suffix_dedup import remove_repeats
from fairweather.llm.tokens import Vocabulary, resolve_tokenizer_path
from fairweather.session import build_session, new_work_dir
from fairweather.sources.paths import to_qualified_uri, read_text, write_text


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep those that match a known script and language.

    The top language must have a probability of at least 0.5. Texts that are null, empty or have no letters are dropped.
    Nulls in other columns, including ``lang``, are allowed. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return LanguageModel.train(docs).accepted(docs, min_score=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near matches and duplicate rows, keeping the smallest id in each cluster.

    Null ids sort last, and ties on id are broken by a checksum of the text. Null, empty and blank texts never
    match another document and are kept. Nulls in other columns pass through.
    """
    return JaccardJoin(
        docs.select(*DOCUMENT_COLUMNS), percent=80, width=5
    ).deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of substrings of 100 bytes or more, and drop documents left with no words.

    Null and empty texts pass through, as do nulls in other columns. Null ids sort last, and ties on id are broken
    by a checksum of the text. Duplicate rows are treated as one document and receive the same edits.
    """
    return remove_repeats(docs.select(*DOCUMENT_COLUMNS), length=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled mixture of the same size with cyclic source weights 1, 2, 3 and up to three rows per document.

    The null source sorts last. Null and empty texts consume no budget, and rows with other nulls are sampled
    normally. Duplicate rows count separately, and sampling ties are broken by id.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        Mixture(docs, assign_cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3)
        .documents()
        .drop("epoch")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences, returning one row per chunk with its token ``ids`` and their checksum.

    A null or empty text yields only the EOS token, and a null id stays null. Duplicate rows are packed once per
    occurrence, and chunks of equal length are packed in input order.
    """
    packer = SequencePacker(
        Vocabulary.load(spark, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=0),
        capacity=1024,
    )
    return packer.pieces(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage in the ``work`` directory and skipping completed stages.

    A work directory is tied to one input directory, whose documents must not change between attempts.
    """
    input_uri = to_qualified_uri(spark, sf_dir)
    marker_path = f"{work}/input.txt"
    if not (previous_uri := read_text(spark, marker_path)):
        write_text(spark, marker_path, input_uri)
    elif previous_uri != input_uri:
        raise ValueError(
            f"{work} holds the work on {previous_uri}, not on {input_uri}."
        )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{work}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. Each result is written as Parquet and read again."""
    return run_with_checkpoints(spark, sf_dir, new_work_dir(spark, "pipeline"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results; name it again to resume a failed run",
    )
    arguments = parser.parse_args()
    session = build_session()
    pieces = (
        run_with_checkpoints(session, arguments.data, arguments.work)
        if arguments.work
        else run(session, arguments.data)
    )
    pieces.write.parquet(arguments.output, compression="zstd")
