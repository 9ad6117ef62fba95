SELECT change_id, host, ts, first_ts, target FROM file_churn_bursts
