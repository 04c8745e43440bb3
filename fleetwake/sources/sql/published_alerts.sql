-- The readable messages of the alert topic.
-- uses: strict_payloads
SELECT * FROM strict_payloads WHERE source = 'alert_topic' AND is_readable
