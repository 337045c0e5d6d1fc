"""Simple DuckDB versions of the corpus queries expressible in SQL, used as an independent check."""

EXACT_DUPLICATES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents
    )
    SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
        doc_id = keep_id AS kept, sha256(text) AS text_sha256
    FROM normalised
    WINDOW equals AS (PARTITION BY text)
"""

QUALITY_RULES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, source, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            count(*) OVER (PARTITION BY source) AS host_documents
        FROM documents
    ), windows AS (
        SELECT doc_id, place,
            word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS three_words
        FROM (SELECT doc_id, unnest(words) word, generate_subscripts(words, 1) place FROM texts)
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    ), repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
        FROM (
            SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM windows
            WHERE three_words IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
        )
        GROUP BY doc_id
    ), lines AS (
        SELECT *, lower(trim(regexp_replace(
            regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ')) AS plain
        FROM (
            SELECT doc_id, source, host_documents, unnest(string_split(body, chr(10))) AS line
            FROM texts
        )
    ), judged AS (
        SELECT *, plain != '' AND count(DISTINCT doc_id) OVER (PARTITION BY source, plain)
            > if(length(plain) >= 20, 4, greatest(4, 0.005 * host_documents)) AS frequent
        FROM lines
    ), per_document AS (
        SELECT doc_id,
            count(line) FILTER (plain != '') - count(DISTINCT line) FILTER (plain != '')
                AS n_dup_lines,
            count(*) FILTER (frequent) AS n_removed_lines,
            sum(length(plain)) AS line_chars,
            sum(if(frequent, length(plain), 0))::BIGINT AS lost_chars
        FROM judged GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
        n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
        NOT base_failed AND 2 * lost_chars <= line_chars AS kept,
        n_removed_lines, lost_chars
    FROM texts JOIN per_document USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
