-- UTF-16 length: code points plus one for each character outside the BMP.
SELECT post_id, received_at, (length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INTEGER AS length FROM feed_posts WHERE text IS NOT NULL
