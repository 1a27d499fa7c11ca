"""DuckDB equivalents of the reports in ``queries`` that can be expressed in SQL."""

from tagtally.llm.quality import STOP_WORDS

QUALITY_REPORT = rf"""
WITH parts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')]
               AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), repeated AS (
    SELECT doc_id, place FROM (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM parts))
    WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS capitals,
           len([x FOR x IN words IF lower(x) IN {STOP_WORDS}]) AS stop_words,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           len([x FOR x IN lines IF regexp_matches(x, '^[\s\v]*[-*•‣◦▪][\s\v]')]) AS bullets,
           len([x FOR x IN lines IF regexp_matches(x, '(\.\.\.|…)[\s\v]*$')]) AS ellipses,
           (SELECT count(DISTINCT place + step) FROM repeated r, range(5) steps(step)
            WHERE r.doc_id = p.doc_id) AS n_repeat_words
    FROM parts p
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'n_words', NULL),
        if(word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'mean_word_length', NULL),
        if(n_symbols > if(n_words >= 20, 0.1, 0.3) * n_words, 'symbol_ratio', NULL),
        if(capitals > 0.4 * word_chars, 'capital_ratio', NULL),
        if(n_words >= 50 AND stop_words < 0.04 * n_words, 'stop_word_ratio', NULL),
        if(n_repeat_words > 0.2 * n_words, 'repeat_word_ratio', NULL),
        if(n_dup_lines > 0.3 * n_lines, 'dup_line_ratio', NULL),
        if(bullets > 0.9 * n_lines, 'bullet_line_ratio', NULL),
        if(ellipses > 0.3 * n_lines, 'ellipsis_line_ratio', NULL)) AS failed
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed = '' AS kept, failed
FROM judged
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, text, size, place, array_to_string(words[place:place + size - 1], ' ') AS run
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM (
            SELECT item_id::VARCHAR AS item_id, text, {_WORDS} AS words,
                   least(len(words), 10) AS size
            FROM benchmark)
        WHERE size > 0)
), runs AS (
    SELECT doc_id, start, array_to_string(ten[:size], ' ') AS run FROM (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
              FROM docs))
    JOIN (SELECT DISTINCT size, split_part(run, ' ', 1) AS word FROM windows) w ON w.word = ten[1]
), found AS MATERIALIZED (
    SELECT DISTINCT doc_id, item_id, text, size, place, start FROM runs JOIN windows USING (run)
), passages AS (
    SELECT doc_id, count(*) + size - 1 AS length FROM (
        SELECT *, start - place AS shift,
               start - row_number() OVER (PARTITION BY doc_id, item_id, text, shift ORDER BY start)
                   AS passage
        FROM found)
    GROUP BY doc_id, item_id, text, size, shift, passage
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT *, unnest(range(start, start + size)) AS word FROM found) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
       (SELECT coalesce(max(length), 0) FROM passages p WHERE p.doc_id = d.doc_id) AS longest_match
FROM docs d LEFT JOIN hits USING (doc_id)
"""

# DuckDB has no built-in CRC-32, so compute it bit by bit for each distinct word.
IMPORTANCE_REPORT = f"""
WITH uses AS MATERIALIZED (
    SELECT doc_id, unnest({_WORDS}) AS word, true AS in_corpus FROM documents
    UNION ALL SELECT NULL, unnest({_WORDS}), false FROM benchmark
), hashed AS MATERIALIZED (
    SELECT word, xor(4294967295, list_reduce(
        [4294967295::BIGINT] || flatten([[(('0x' || pair)::BIGINT >> b) & 1 FOR b IN range(8)]
                                         FOR pair IN regexp_extract_all(hex(word), '..')]),
        lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384))) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM uses)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(in_corpus)::DOUBLE AS s, count_if(NOT in_corpus)::DOUBLE AS t
          FROM uses JOIN hashed USING (word) GROUP BY bucket)
), scored AS (
    SELECT doc_id, coalesce(n, 0) AS n_features, coalesce(floor(total / n), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN (
        SELECT doc_id, count(*) AS n, sum(gain) AS total
        FROM uses JOIN hashed USING (word) JOIN gains USING (bucket) GROUP BY doc_id
    ) USING (doc_id)
)
SELECT *, CASE WHEN n_features >= 20 AND row_number() OVER best <= count(*) OVER alike // 10
               THEN row_number() OVER best END AS rank
FROM scored
WINDOW alike AS (PARTITION BY n_features >= 20),
       best AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id)
"""

# The ``license_report`` columns that depend only on the base phrases.
LICENSE_PHRASES = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, place - 1 AS place, CASE
        WHEN three[:2] = ['cc', 'by'] THEN 'cc-by'
        WHEN three = ['general', 'public', 'license'] THEN 'gpl'
        WHEN three = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM docs))
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM docs)
LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""
