-- What reading a conversation's examples back must find. Tags and the line feed take 27 characters a turn.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS turn_no,
           role = 'assistant' OR turn_no = count(*) OVER (PARTITION BY conv_id) AS ends_example,
           27 + length(role || text) + len(regexp_extract_all(role || ' ' || text, '<\\*/?(turn|role)>')) AS chars
    FROM turns
), running AS (
    SELECT *, sum(chars) OVER (PARTITION BY conv_id ORDER BY turn_no) AS chars_so_far FROM numbered
)
SELECT conv_id,
       count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn_no)) AS turns_sha256,
       sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
       sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn_no)) AS loss_sha256,
       sum(if(ends_example, chars_so_far, 0))::BIGINT AS formatted_chars,
       count(*) FILTER (ends_example) AS n_examples
FROM running
GROUP BY conv_id
