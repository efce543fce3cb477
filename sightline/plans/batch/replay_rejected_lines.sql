SELECT * FROM recovered_events
