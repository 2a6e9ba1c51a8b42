"""DuckDB SQL that states what corpus queries return, by other means than the operators use."""

from string import ascii_lowercase, ascii_uppercase

LOWERED_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# Reads ``runs``, which has one ``word`` per occurrence. Near words meet where one letter is cut out of one or both.
VARIANTS_OF_RUNS_SQL = """
    words AS (SELECT word, count(*) AS n FROM runs WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
    cuts AS (
        SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
        FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
    ),
    near AS (
        SELECT a.word, b.word AS other FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word != b.word
        UNION SELECT word, rest FROM cuts WHERE rest IN (SELECT word FROM words)
        UNION SELECT rest, word FROM cuts WHERE rest IN (SELECT word FROM words)
    ),
    best AS (
        SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
        FROM near JOIN words ON words.word = other
        GROUP BY near.word
    ),
    forms AS (SELECT word, other AS form, other_n AS form_n FROM words JOIN best USING (word) WHERE other_n >= 10 * n),
    steps(word, root, depth) AS (
        SELECT word, word, 0 FROM words
        UNION ALL SELECT steps.word, form, depth + 1 FROM steps JOIN forms ON forms.word = root
    )
    SELECT word, form, root, n, coalesce(n_near, 0) AS n_near, form_n
    FROM words
    JOIN (SELECT word, arg_max(root, depth) AS root FROM steps GROUP BY word) USING (word)
    LEFT JOIN best USING (word)
    LEFT JOIN forms USING (word)
"""

SPELLING_VARIANTS_SQL = rf"""
    WITH RECURSIVE runs AS (SELECT unnest(regexp_extract_all({LOWERED_TEXT_SQL}, '[\pL\pM]+')) AS word FROM documents),
    {VARIANTS_OF_RUNS_SQL}
"""
