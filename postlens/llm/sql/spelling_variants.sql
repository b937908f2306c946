WITH RECURSIVE letter_runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
),
vocabulary AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM letter_runs
    WHERE length(run) >= 5
    GROUP BY word
    HAVING n >= 3
),
shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM vocabulary)
),
near AS (
    SELECT one.word, two.word AS other
    FROM shortened one JOIN shortened two USING (place, rest)
    WHERE one.word <> two.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS rival, max(n) AS rival_n
    FROM near JOIN vocabulary ON other = vocabulary.word
    GROUP BY near.word
),
forms AS (
    SELECT
        word,
        n,
        coalesce(n_near, 0) AS n_near,
        CASE WHEN rival_n >= 2 * n THEN rival END AS form,
        CASE WHEN rival_n >= 2 * n THEN rival_n END AS form_n
    FROM vocabulary LEFT JOIN best USING (word)
),
roots(word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
