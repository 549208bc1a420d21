SELECT account_id, flag_text AS sent_flag, flag AS risk_flag FROM risk_rows WHERE feed = 'risk_feed'
