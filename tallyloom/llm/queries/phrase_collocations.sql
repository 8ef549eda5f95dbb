WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest([words[at_word:at_word + size - 1] FOR at_word IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 4) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates AS own
    WHERE NOT EXISTS (
        FROM candidates AS longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND 100 * longer.a >= 50 * own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN sizes USING (lang)
QUALIFY rank <= 2000
