WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM texts
), trigrams AS (
    SELECT *, lag(w3, 2) OVER earlier AS w1, lag(w3) OVER earlier AS w2
    FROM words WINDOW earlier AS (PARTITION BY doc ORDER BY place)
), counts_in_others AS (
    SELECT doc, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc), 1) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, doc) AS c1,
           count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3) - count(w1) OVER (PARTITION BY w1, w2, w3, doc) AS c3
    FROM trigrams
), scored AS (
    SELECT doc, c1, c3, log10(CASE
               WHEN c3 > 0 THEN c3 / lag(c2) OVER earlier
               WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER earlier
               WHEN c1 > 0 THEN pow(0.4, least(place, 3) - 1) * c1 / c0
               ELSE pow(0.4, least(place, 3)) / c0 END) AS score
    FROM counts_in_others WINDOW earlier AS (PARTITION BY doc ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c1 = 0) AS n_unseen, count(*) FILTER (c3 > 0) AS n_full_order,
       coalesce(sum(score), 0) AS log10_score, pow(10, -avg(score)) AS perplexity
FROM texts LEFT JOIN scored USING (doc)
GROUP BY doc, doc_id
