-- uses: word_window_count_backfill
SELECT * FROM word_window_count_backfill
