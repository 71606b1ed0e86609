-- uses: messages
SELECT message_id, reason, deliveries, sent_at, body FROM messages WHERE reason IS NOT NULL
