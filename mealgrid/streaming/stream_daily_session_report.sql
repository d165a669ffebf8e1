SELECT * FROM daily_session_report
