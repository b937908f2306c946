WITH RECURSIVE texts AS (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        source,
        coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
triples AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM placed
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS words FROM repeated, range(3) AS steps(step) GROUP BY row_no
),
tested AS (
    SELECT
        doc_id,
        source,
        len(texts.words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.words, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(
            ',',
            CASE WHEN n_words < 50 THEN 'short' END,
            CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repetitive' END,
            CASE WHEN 100 * n_symbols > 10 * n_words THEN 'symbols' END,
            CASE WHEN 100 * n_dup_lines > 30 * len(lines) THEN 'repeated_lines' END,
            CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END
        ) AS failed_rules
    FROM texts LEFT JOIN covered USING (row_no)
),
hosts AS (
    SELECT source, count(*) AS n, avg((failed_rules <> '')::INT) AS rate FROM tested WHERE source IS NOT NULL GROUP BY source
),
priors(pass, mean, strength) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT pass + 1, mean, CASE WHEN tells THEN greatest(1 / greatest(correlation, 1 / 1000001) - 1, 1) ELSE 1 END
    FROM (
        SELECT
            pass,
            sum(w * rate) / sum(w) AS mean,
            count(*) > 1 AND max(n) > 1 AND mean > 0 AND mean < 1 AS tells,
            sum(w / n) - sum(w * w / n) / sum(w) AS by_chance,
            ((sum(w * rate * rate) - mean * sum(w * rate)) / (mean * (1 - mean)) - by_chance)
                / (sum(w) - sum(w * w) / sum(w) - by_chance) AS correlation
        FROM (SELECT pass, n, rate, n / (n + strength) AS w FROM priors, hosts WHERE pass < 3)
        GROUP BY pass
    )
),
rated AS (
    SELECT
        source,
        (n * rate + mean * strength) / (n + strength) AS host_rate,
        CASE WHEN host_rate > 2 / 3 THEN 'blocked' WHEN host_rate > 0.1 THEN 'watched' ELSE 'trusted' END AS host_verdict
    FROM hosts, priors
    WHERE pass = 3
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND CASE host_verdict WHEN 'blocked' THEN false WHEN 'watched' THEN failed_rules = '' ELSE true END AS kept,
    failed_rules, host_rate, host_verdict
FROM tested LEFT JOIN rated USING (source)
