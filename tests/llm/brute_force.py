"""Brute-force reference implementations of the corpus operators, used to compute expected test results."""

import math
import re
import string
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import xxhash

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER_CASE))
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def links(
    texts: dict[int, str | None], threshold_percent: int = 80, width: int = 5
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by (lower id, higher id)."""
    shingle_sets = {
        doc_id: shingles
        for doc_id in sorted(texts)
        if (shingles := build_shingles(texts[doc_id], width))
    }
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (
                union := len(left) + len(right) - overlap
            ):
                similarities[left_id, right_id] = overlap / union
    return similarities


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def find_repeated_spans(
    texts: Iterable[bytes], length: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text in order, the maximal spans covered by previously seen byte windows."""
    seen, result = set(), []
    for data in texts:
        spans = []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) not in seen:
                seen.add(window)
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        result.append(spans)
    return result


def slices_outside_spans(data: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [
        data[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def compute_base_signals(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_alpha_tokens(text: str | None) -> list[str]:
    return re.findall("[a-z\u00c0-\u00ff]+", (text or "").translate(_LOWER_CASE))


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, left, right)) == 1
    return len(longer) == len(shorter) + 1 and shorter in (
        longer[:i] + longer[i + 1 :] for i in range(len(longer))
    )


def group_spelling_variants(counts: Mapping[str, int], ratio: int = 10) -> list[tuple]:
    """Return (word, dominant form, root, word count, number of one-edit neighbors, form count) for each word."""
    neighbors = {word: [] for word in counts}
    forms = {}
    for left, right in combinations(counts, 2):
        if is_one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    for word, candidates in neighbors.items():
        dominant = [
            candidate
            for candidate in candidates
            if counts[candidate] >= ratio * counts[word]
        ]
        forms[word] = min(
            dominant,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(form),
        )
        for word, form in forms.items()
    ]


def compute_source_divergence(
    rows: Iterable[tuple], min_documents: int = 10, limit: int = 10
) -> list[tuple]:
    """Compute the source divergence report from rows of the documents table."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = []
    for _, text, lang, source, _ in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_shares(counts: Counter, vocabulary: list[str]) -> list[int]:
        total = sum(counts[term] + 2 for term in vocabulary)
        return [1 + 10**9 * (counts[term] + 2) // total for term in vocabulary]

    def distance(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, sources in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        source_shares = {
            source: compute_smoothed_shares(counts, vocabulary)
            for source, counts in sources.items()
        }
        overall_shares = compute_smoothed_shares(
            sum(sources.values(), Counter()), vocabulary
        )
        for source, counts in sources.items():
            pairs = [
                (
                    -sum(map(distance, source_shares[source], source_shares[other])),
                    other,
                )
                for other in sources
                if other != source
            ]
            term_shares = zip(
                vocabulary, source_shares[source], overall_shares, strict=True
            )
            terms = [
                (-distance(p, q), term)
                for term, p, q in term_shares
                if counts[term] and p > q
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:limit]),
            ):
                report += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return report


def find_contamination(
    texts: Iterable[str | None],
    items: Iterable[tuple],
    length: int = 10,
    percent: int = 100,
) -> list[tuple]:
    """Return (word count, matched word count, matched byte spans, leaked benchmark item ids) for each text."""

    def tokenize(text: str | None) -> list[re.Match]:
        return list(
            re.finditer(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index, result = defaultdict(set), []
    for item_id, text in items:
        if words := [token[0] for token in tokenize(text)]:
            width = min(length, math.ceil(len(words) * percent / 100))
            for i in range(len(words) - width + 1):
                ngram_index[tuple(words[i : i + width])].add(item_id)
    widths = set(map(len, ngram_index))
    for tokens in map(tokenize, texts):
        words = tuple(token[0] for token in tokens)
        matched_positions = set()
        leaked_ids = set()
        spans = []
        for width in widths:
            for i in range(len(words) - width + 1):
                if words[i : i + width] in ngram_index:
                    matched_positions.update(range(i, i + width))
                    leaked_ids |= ngram_index[words[i : i + width]]
        for i in sorted(matched_positions):
            spans.append(
                (
                    spans.pop()[0] if i - 1 in matched_positions else tokens[i].start(),
                    tokens[i].end(),
                )
            )
        result.append(
            (
                len(tokens),
                len(matched_positions),
                spans,
                sorted(map(str, leaked_ids - {None})),
            )
        )
    return result


def train_ftrl(
    shards: list[list[tuple[dict, int]]], n_classes: int, config
) -> dict[tuple[int, int], float]:
    """Train on shards of (features, label) examples and return the non-zero weights, keyed by (class, feature)."""

    def compute_weight(z: float, n: float) -> float:
        denominator = (config.beta + math.sqrt(n)) / config.alpha + config.l2
        return (
            0.0
            if abs(z) <= config.l1
            else -(z - math.copysign(config.l1, z)) / denominator
        )

    def train_epoch(state: dict, examples: list) -> dict:
        for start in range(0, len(examples), config.batch_rows):
            weights, gradient = {
                key: compute_weight(*sums) for key, sums in state.items()
            }, Counter()
            for features, label in examples[start : start + config.batch_rows]:
                logits = [
                    sum(weights.get((c, f), 0) * x for f, x in features.items())
                    for c in range(n_classes)
                ]
                for c, logit in enumerate(logits):
                    error = math.exp(logit) / sum(map(math.exp, logits)) - (c == label)
                    gradient.update({(c, f): error * x for f, x in features.items()})
            for key, (z, n) in state.items():
                g = gradient[key]
                state[key] = (
                    z
                    + g
                    - (math.sqrt(n + g * g) - math.sqrt(n))
                    / config.alpha
                    * weights[key],
                    n + g * g,
                )
        return state

    global_state = {
        (label, f): (0.0, 0.0)
        for shard in shards
        for features, label in shard
        for f in features
    }
    for _ in range(config.epochs):
        shard_states = [train_epoch(dict(global_state), shard) for shard in shards]
        global_state = {
            key: [
                sum(state[key][i] for state in shard_states) / len(shards)
                for i in (0, 1)
            ]
            for key in global_state
        }
    return {
        key: compute_weight(*sums)
        for key, sums in global_state.items()
        if compute_weight(*sums)
    }


def fit_label_model(
    vote_matrix: list[list[bool]], polarities: list[bool], iterations: int = 300
) -> list[float]:
    """Fit with EM and return the prior for good documents, then the labelers' firing rates on good and on bad ones."""

    def estimate_rates(weights: list[float], pseudo_counts: list[float]) -> list[float]:
        counts = [
            sum(weight for weight, vote in zip(weights, column) if vote)
            for column in zip(*vote_matrix)
        ]
        return [
            (count + pseudo_count) / (sum(weights) + 10)
            for count, pseudo_count in zip(counts, pseudo_counts)
        ]

    def likelihood(votes: list[bool], firing_rates: list[float]) -> float:
        return math.prod(
            rate if vote else 1 - rate for vote, rate in zip(votes, firing_rates)
        )

    posteriors = [
        (
            0.05
            if any(
                vote and not is_positive for vote, is_positive in zip(votes, polarities)
            )
            else 0.95
        )
        for votes in vote_matrix
    ]
    for _ in range(iterations):
        prior = (sum(posteriors) + 1) / (len(vote_matrix) + 2)
        good_rates = estimate_rates(
            posteriors, [9 if is_positive else 0.1 for is_positive in polarities]
        )
        bad_rates = estimate_rates(
            [1 - p for p in posteriors],
            [5 if is_positive else 3 for is_positive in polarities],
        )
        odds = [
            prior
            * likelihood(votes, good_rates)
            / ((1 - prior) * likelihood(votes, bad_rates))
            for votes in vote_matrix
        ]
        posteriors = [x / (1 + x) for x in odds]
    return [prior, *good_rates, *bad_rates]


def broken_rules(text: str) -> set[str]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = compute_base_signals(
        text
    )
    words = split_words(text)
    categories = [unicodedata.category(char) for char in "".join(split_words(text))]
    rules = {
        "too_short": n_words < 10,
        "repeated_phrases": 5 * n_repeat_words > n_words,
        "odd_word_length": not 2 * n_words <= word_chars <= 20 * n_words,
        "many_symbols": 4 * n_symbols > n_words,
        "repeated_lines": 2 * n_dup_lines
        > sum(bool(split_words(line)) for line in text.split("\n")),
        "stuttering": 3 * sum(map(str.__eq__, words, words[1:])) > n_words,
        "few_letters": 2 * sum(category[0] not in "LM" for category in categories)
        > word_chars,
        "shouting": 3 * categories.count("Lu") > word_chars,
    }
    return {name for name, is_violated in rules.items() if is_violated}


def compute_sample_counts(
    texts: Mapping[int, str], target_words: float
) -> dict[int, int]:
    """Return how many times each document of one source is sampled, using seed 0 and the default quality score."""

    def sampling_key(doc_id: int) -> float:
        data, digest = texts[doc_id].encode(), 42
        for value, width in ((0, 4), (doc_id, 8), (zlib.crc32(data), 8)):
            digest = xxhash.xxh64_intdigest(
                value.to_bytes(width, "little", signed=True), digest
            )
        noise_count = len(re.findall(r"[0-9#*$%&|<>!=_{}]+", texts[doc_id]))
        return -math.log(((digest >> 12) + 0.5) / 2**52) * (
            1 + 50 * noise_count / (len(data) + 1)
        )

    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    (epochs, remaining_words), sample_counts = (
        divmod(target_words, sum(word_counts.values())),
        {},
    )
    for doc_id in sorted(texts, key=sampling_key):
        sample_counts[doc_id] = int(epochs) + (
            word_counts[doc_id] / 2 < remaining_words
        )
        remaining_words -= word_counts[doc_id]
    return sample_counts
