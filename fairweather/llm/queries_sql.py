"""DuckDB reference queries for the ``queries`` results that can be expressed in SQL. The tests compare the two."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

JACCARD_COMPONENTS = f"""
    WITH RECURSIVE lowered AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered) WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT here, there
        FROM (
            SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS overlap
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
        WHERE 100 * overlap >= 80 * (a.n + b.n - overlap)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, there FROM reached JOIN links ON here = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

# Water-filling: sources reach their cap in order of size / weight. Each position in that order gives a candidate
# level at which the uncapped sources share the remaining budget. The highest candidate is the correct level.
SOURCE_TARGETS = f"""
    WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT (sum(source_size) OVER () - coalesce(sum(3 * source_size) OVER fuller, 0))
            / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS per_weight
        FROM sources
        WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT doc_id, size, source_size,
        least(3 * source_size, weight * (SELECT max(per_weight) FROM levels))::DOUBLE AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

BASE_SIGNALS = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    phrases AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
            unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
        FROM split),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) AS steps(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)"""

LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
LETTER_RUNS = rf"regexp_extract_all({LOWERED_TEXT}, '[a-z\x{{C0}}-\x{{FF}}]+')"


def build_spelling_groups_sql(occurrences: str) -> str:
    """Build the query that groups spelling variants in the ``word`` column of the relation ``occurrences``.

    Words at edit distance 1 are found by joining on single-letter deletions.
    """
    return f"""
    WITH RECURSIVE counts AS MATERIALIZED (
        SELECT word, count(*) AS n FROM {occurrences} WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
    cuts AS MATERIALIZED (
        SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
        FROM (SELECT word, unnest(range(length(word))) AS place FROM counts)),
    shortened AS (SELECT word, rest FROM cuts WHERE rest IN (SELECT word FROM counts)),
    near(word, other) AS (
        SELECT a.word, b.word FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word <> b.word
        UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened),
    best AS (
        SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
        FROM near JOIN counts ON counts.word = other GROUP BY near.word),
    forms AS MATERIALIZED (
        SELECT word, n, coalesce(n_near, 0) AS n_near, CASE WHEN other_n >= 10 * n THEN other END AS form,
            CASE WHEN other_n >= 10 * n THEN other_n END AS form_n
        FROM counts LEFT JOIN best USING (word)),
    rooted(word, root) AS (
        SELECT word, word FROM forms WHERE form IS NULL
        UNION ALL SELECT forms.word, root FROM forms JOIN rooted ON form = rooted.word)
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN rooted USING (word)"""


SPELLING_GROUPS = build_spelling_groups_sql(
    f"(SELECT unnest({LETTER_RUNS}) AS word FROM documents)"
)

SOURCE_DIVERGENCE = rf"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
            regexp_extract_all({LOWERED_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents),
    uses AS MATERIALIZED (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
    kept AS (SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
    sources AS (SELECT DISTINCT lang, source FROM docs),
    counts AS (
        SELECT lang, source, term, lang_n, count(doc) AS n
        FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
    shares AS MATERIALIZED (
        SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER own AS p,
            1 + 1000000000::HUGEINT * (lang_n + 2) // sum(lang_n + 2) OVER own AS q
        FROM counts WINDOW own AS (PARTITION BY lang, source)),
    parts(lang, source, part, item, amount) AS (
        SELECT lang, a.source, 'pair', b.source, 0 FROM sources a JOIN sources b USING (lang)
        UNION ALL SELECT lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // (a.p + b.p)
            FROM shares a JOIN shares b USING (lang, term)
        UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
    FROM (SELECT lang, source, part, item, sum(amount)::BIGINT AS value FROM parts GROUP BY ALL)
    WHERE part = 'term' OR item <> source QUALIFY part = 'pair' OR rank <= 10"""

_ITEM_WORDS_SQL = (
    rf"regexp_extract_all({LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS = f"""
    WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_ITEM_WORDS_SQL} AS words FROM documents),
    windows AS MATERIALIZED (
        SELECT item, width,
            unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM (SELECT item_id::VARCHAR AS item, {_ITEM_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark)
        WHERE width > 0),
    phrases AS (
        SELECT doc, unnest(range(1, len(words) - width + 2)) AS place,
            unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM docs, (SELECT DISTINCT width FROM windows)),
    leaks AS (
        SELECT doc, count(DISTINCT hit) AS hits, list_sort(list_distinct(list(item))) AS items
        FROM (SELECT doc, item, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase))
        GROUP BY doc)
    SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM docs LEFT JOIN leaks USING (doc)"""
