"""Text statistics used by quality rules and weak labellers, as native Spark expressions that run in the JVM."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fairweather.llm.documents import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    split_words,
)

PHRASE_WORDS = 5
BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_POSITION_BITS = 31


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_matched_chars(text: Column, pattern: str) -> Column:
    return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))


def _filter_duplicate_entries(
    entries: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``entries`` and keep only those that match an adjacent entry according to ``is_match``."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def matches_adjacent(entry: Column, index: Column) -> Column:
            return is_match(entry, get(sorted_entries, index - 1)) | is_match(
                entry, get(sorted_entries, index + 1)
            )

        return F.filter(sorted_entries, matches_adjacent)

    return evaluate_once(sort_array(entries), keep_duplicates)


def _count_repeated_phrase_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram of ``PHRASE_WORDS`` words that occurs more than once.

    N-grams are first sorted as packed integers, with the hash in the high bits and the position in the low bits.
    Only those with a duplicate hash are compared as text.
    """

    def get_ngram(position: Column) -> Column:
        return F.slice(all_words, position + 1, PHRASE_WORDS)

    def decode_ngram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            array_join(get_ngram(position), " ").alias("phrase"),
            position.alias("place"),
        )

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = transform(
            positions,
            lambda position, i: least(
                position - get(positions, i - 1), lit(PHRASE_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        packed_keys = transform(
            hashes,
            lambda ngram_hash, position: shiftleft(
                ngram_hash, _POSITION_BITS
            ).bitwiseOR(position),
        )
        candidates = _filter_duplicate_entries(
            packed_keys, lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
        )
        duplicates = _filter_duplicate_entries(
            transform(candidates, decode_ngram), lambda a, b: a["phrase"] == b["phrase"]
        )
        has_duplicate_hash = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicate_hash,
            evaluate_once(sort_array(duplicates["place"]), count_covered_words),
        ).otherwise(0)

    def extend_ngram_hashes(hashes: Column, extra_words: int) -> Column:
        """Combine n-gram hashes into the hashes of n-grams that are ``extra_words`` longer."""

        def combine_hashes(values: Column) -> Column:
            n_ngrams = greatest(size(values) - extra_words, lit(0))
            return zip_with(
                F.slice(values, 1, n_ngrams),
                F.slice(values, extra_words + 1, n_ngrams),
                lambda a, b: xxhash64(a, b),
            )

        return evaluate_once(hashes, combine_hashes)

    # Hash 2-grams, then 4-grams, then 5-grams.
    return evaluate_once(
        reduce(extend_ngram_hashes, (1, 2, 1), all_words), count_repeated_words
    )


def _count_consecutive_repeats(all_words: Column) -> Column:
    return size(
        F.filter(all_words, lambda word, position: word == get(all_words, position - 1))
    )


@dataclass(frozen=True)
class TextSignals:
    """Per-document counts, each a ``bigint`` column. Spark computes only those that a query uses."""

    n_words: Column
    # Total code points in words.
    word_chars: Column
    # Occurrences of the characters # * $ % & | < >.
    n_symbols: Column
    # Non-blank lines; lines that duplicate an earlier line; lines that end in terminal punctuation.
    n_lines: Column
    n_dup_lines: Column
    n_finished_lines: Column
    # Words covered by a 5-gram that occurs more than once, including its first occurrence.
    n_repeat_words: Column
    # Words identical to the previous word.
    n_stutters: Column
    n_distinct_words: Column
    # Words without a letter or digit.
    n_bare_marks: Column
    # Non-letter code points in words; uppercase letters; exclamation marks.
    n_non_letters: Column
    n_capitals: Column
    n_exclamations: Column


def compute_text_signals(all_words: Column | None = None) -> TextSignals:
    """Build the signals for the ``text`` column, all 0 for null text. Pass ``all_words`` to avoid splitting it again."""
    text = text_or_empty()
    all_words = split_words(text) if all_words is None else all_words
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(all_words),
        "word_chars": length(array_join(all_words, "")),
        "n_symbols": _count_matches(text, "[#*$%&|<>]"),
        "n_lines": size(lines),
        "n_dup_lines": evaluate_once(
            lines, lambda values: size(values) - size(array_distinct(values))
        ),
        "n_finished_lines": _count_matches(
            text, r"""[.!?…。"”»][\x20\x09\x0B-\x0D]*+(?:\n|\z)"""
        ),
        "n_repeat_words": evaluate_once(all_words, _count_repeated_phrase_words),
        "n_stutters": evaluate_once(all_words, _count_consecutive_repeats),
        "n_distinct_words": size(array_distinct(all_words)),
        "n_bare_marks": size(
            F.filter(all_words, lambda word: ~word.rlike(r"[\p{L}\p{N}]"))
        ),
        "n_non_letters": _count_matched_chars(text, r"[^a-z\p{L}\p{M}\x20\x09-\x0D]+"),
        "n_capitals": _count_matched_chars(text, r"\p{Lu}+"),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
    }
    return TextSignals(**{name: count.cast("bigint") for name, count in counts.items()})
