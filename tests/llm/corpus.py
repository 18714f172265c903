"""Synthetic test documents: text generated from pseudo-words, plus edge-case rows."""

import random
from collections.abc import Iterable, Mapping
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from fairweather.llm.documents import DOCUMENTS_SCHEMA
from tests.support import create_df

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "sen", "ha", "no", "yu", "shi", "ko"],
    "bb": ["bré", "eau", "lle", "oi", "que", "ment", "ç", "vè", "aux", "ier"],
    "cc": ["да", "ро", "вит", "ск", "ля", "жи", "пу", "нь", "ше", "го"],
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "document size group shard slot id_key text_key row pool draw copies epoch place removed score kept lang_pred "
    "logits rejected_by simhash ids start rank running_total _slice _group _salt words votes weight target "
    "word n run node form root term part item value found items n_words n_hit earlier_items"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def articles_with_footers() -> dict[int, str]:
    """Generate six articles with three versions each, one article per permutation of the versions.

    The versions have 100, 124 and 132 shingles: body only, with a footer shared by all articles, and with a postscript
    before that footer. At an 80 percent threshold, the shortest and longest are connected only through the middle one.
    """

    def generate_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    footer, texts = generate_words("footer", 24), []
    for n, order in enumerate(permutations(range(3))):
        article = generate_words(f"article{n}w", 104)
        postscript = generate_words(f"postscript{n}w", 8)
        versions = [article, f"{article} {footer}", f"{article} {postscript} {footer}"]
        texts += [versions[index] for index in order]
    return dict(enumerate(texts))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping or from (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "aa", "web", len(text or "")) for doc_id, text in pairs],
    )


DUPLICATE_ROW = (5, generate_text(1, 60), "aa", "web", 1)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    (3, " \t\r\n", "aa", "", 4),
    (4, generate_text(0, 40_000, "bb"), "bb", "books", None),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (6, generate_text(2, 60), None, None, 1),
    (6, generate_text(3, 60), "aa", "web", 1),
    (None, generate_text(1, 60), "aa", "web", 1),
    (None, generate_text(4, 60, "cc"), "cc", "books", 1),
    (None, None, None, None, None),
    (-(2**63), "12 34 \0 😀", "aa", "web", 9),
]
# Larger than any batch that a task processes.
HUGE_TEXT = f"{generate_text(5, 12_000)}\n" * 100
EDGE_CASE_IDS = [(row[0],) for row in EDGE_CASE_ROWS]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' columns, a column with a dotted name, and a map column."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return docs_df.withColumns(
        extra_columns | {"a.b": lit(1), "tags": create_map(lit("k"), lit("v"))}
    )


def assert_columns_preserved(
    input_df: DataFrame, result_df: DataFrame, *added_columns: str
) -> None:
    """Assert that ``result_df`` keeps the columns from ``with_conflicting_columns``, unchanged except for ``added_columns``."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    passthrough_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in added_columns
    ]
    assert set(result_df.select(*passthrough_columns).first()) == {"extra"}
