-- uses: word_count_files
SELECT word, n, row_number() OVER ranking AS word_rank, (sum(n) OVER ranking)::BIGINT AS covered,
       sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM word_count_files
WHERE word <> ''
WINDOW ranking AS (ORDER BY n DESC, word)
