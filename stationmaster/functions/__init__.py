"""Column expressions shared by the reports: exact means, collated text, calendar parts, bands."""
