-- uses: feed
SELECT id, line, user_id, channel, event_ts, ingest_ts, versions FROM cur
