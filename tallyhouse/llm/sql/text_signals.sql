-- The base quality signals of each document, and whether they fail it.
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
    FROM placed
    WINDOW reading AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (row_no)
