SELECT loan_id, ensemble_prob, ensemble_prediction, decided_at FROM ${latest_member_scores}
