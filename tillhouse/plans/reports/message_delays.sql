SELECT message_id, sold_at, received_at, epoch(received_at - sold_at) AS delay_seconds FROM messages
