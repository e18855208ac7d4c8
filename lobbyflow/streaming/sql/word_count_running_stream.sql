-- uses: chat_words
SELECT word, count(*) AS n, min(received_at) AS first_seen, max(received_at) AS last_seen FROM chat_words GROUP BY word
