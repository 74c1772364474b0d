-- Each interaction event once, unless it arrived more than ten minutes late.
SELECT DISTINCT * FROM ui_events WHERE received_at <= ts + INTERVAL 10 MINUTES
