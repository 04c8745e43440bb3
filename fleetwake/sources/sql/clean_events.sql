-- The readable messages of the clean topic.
-- uses: strict_payloads
SELECT * FROM strict_payloads WHERE source = 'clean_topic' AND is_readable
