"""Domain plans: import, refresh, audits, medals, cohorts, reports, trends, exports."""
