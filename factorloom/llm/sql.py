"""DuckDB reference SQL for some of the `queries`, used by the tests to check their results."""

from factorloom.llm.quality_rules import ALL_STOP_WORDS

RULE_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts
), phrases AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases
    QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len([word FOR word IN words IF lower(word) IN {ALL_STOP_WORDS}]) AS n_stop_words,
        len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•]\s')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) AS n_ellipses,
        greatest(len(words), 1) AS per_word, greatest(len(lines), 1) AS per_line
    FROM parts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'n_words', NULL),
        if(word_chars / per_word NOT BETWEEN 3 AND 12, 'mean_word_length', NULL),
        if(n_symbols / per_word > 0.1, 'symbol_ratio', NULL),
        if(n_stop_words / per_word < 0.06, 'stop_word_ratio', NULL),
        if(n_repeat_words / per_word > 0.5, 'repeat_word_ratio', NULL),
        if(n_dup_lines / per_line > 0.5, 'duplicate_line_ratio', NULL),
        if(n_bullets / per_line > 0.9, 'bullet_line_ratio', NULL),
        if(n_ellipses / per_line > 0.3, 'ellipsis_line_ratio', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), kinds AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < original AS is_revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM kinds
"""

REPEATED_PASSAGES_SQL = """
WITH bytes AS (
    SELECT doc_id, unnest(regexp_extract_all(hex(text), '..')) AS byte,
        unnest(range(strlen(text))) AS place
    FROM documents
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes
), starts AS (
    SELECT doc_id, place, byte,
        length(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS starts_repeat
    FROM strings
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM starts
), edges AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (
        PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (is_removed) AS n_removed,
    count(byte) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN edges USING (doc_id)
GROUP BY doc_id
"""

BEST_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
), suffixes AS (
    SELECT lang, unnest([words[start:start + 2] FOR start IN range(1, len(words) + 1)]) AS words
    FROM pieces
), counts AS (
    SELECT lang, gram, count(*) AS f
    FROM (SELECT lang, unnest([words[:n] FOR n IN range(1, len(words) + 1)]) AS gram FROM suffixes)
    GROUP BY ALL HAVING f >= 10
), around AS (
    SELECT lang, gram, max(f) AS longer
    FROM (SELECT lang, unnest([whole[:2], whole[2:]]) AS gram, f
        FROM counts AS triples(lang, whole, f) WHERE len(whole) = 3)
    GROUP BY ALL
), places AS (
    SELECT lang, gram, f AS a, unnest(range(1, len(gram))) AS k
    FROM counts LEFT JOIN around USING (lang, gram)
    WHERE 100 * coalesce(longer, 0) < 50 * f
), cuts AS (
    SELECT lang, array_to_string(gram, ' ') AS phrase, a, l, r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, gram[:k] AS head, gram[k + 1:] AS tail FROM places)
    JOIN counts AS heads(lang, head, l) USING (lang, head)
    JOIN counts AS tails(lang, tail, r) USING (lang, tail)
    QUALIFY row_number() OVER (PARTITION BY lang, gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

# Each escape sequence adds four characters to the formatted text.
CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS who, coalesce(text, '') AS said,
        row_number() OVER (ORDER BY turn NULLS LAST, role NULLS FIRST, text NULLS FIRST) AS place
    FROM conversations
), marked AS (
    SELECT *, if(who = 'assistant', said, '') AS trained,
        CASE who WHEN 'system' THEN '[SYSTEM][/SYSTEM]' WHEN 'user' THEN '[INST][/INST]'
            WHEN 'assistant' THEN '[REPLY]</s>' ELSE '[ROLE][/ROLE][/TURN]' || who END AS markers,
        len(regexp_extract_all(who || ' ' || said,
            '&#|</?s>|\[(/?SYSTEM|/?INST|REPLY|/?ROLE|/TURN)\]')) AS n_escapes
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(who || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(length(trained))::BIGINT AS loss_chars,
    sha256(string_agg(trained, '' ORDER BY place)) AS loss_sha256,
    (3 + sum(length(markers || said) + 4 * n_escapes))::BIGINT AS formatted_chars
FROM marked GROUP BY conv_id
"""
