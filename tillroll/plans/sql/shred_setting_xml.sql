SELECT * EXCLUDE (steers_jobs) FROM ${setting_entries}
