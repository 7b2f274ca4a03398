WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
endings AS (
    SELECT *, lag(word) OVER in_order || ' ' || word AS bigram, lag(word, 2) OVER in_order || ' ' || bigram AS trigram
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
ngrams AS (SELECT doc_id, place, unnest([0, 1, 2, 3]) AS n, unnest(['', word, bigram, trigram]) AS ngram FROM endings),
counted AS (
    SELECT doc_id, place, n,
        count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS elsewhere
    FROM ngrams WHERE ngram IS NOT NULL
),
scored AS (
    SELECT own.doc_id, own.place, count(*) FILTER (own.n > 0 AND own.elsewhere = 0) AS backoffs,
        arg_max(if(own.n = 0, 1 / (own.elsewhere + 1), own.elsewhere / context.elsewhere), own.n)
            FILTER (own.n = 0 OR own.elsewhere > 0) AS ratio
    FROM counted AS own LEFT JOIN counted AS context
        ON context.doc_id = own.doc_id AND context.n = own.n - 1 AND context.place = own.place - (own.n > 1)::int
    GROUP BY ALL
)
SELECT doc_id, count(place) AS n_words, coalesce(sum(backoffs), 0)::bigint AS n_backoffs,
    coalesce(fsum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score, exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
