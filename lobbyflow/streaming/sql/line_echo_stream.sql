-- uses: chat_lines
SELECT line_id, line FROM chat_lines
