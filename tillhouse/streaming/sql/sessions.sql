SELECT user_id, session_start, session_end, event_count, purchases FROM ({{analytics/user_sessions}})
