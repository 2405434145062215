SELECT * EXCLUDE (decided_at) FROM ${latest_member_scores}
