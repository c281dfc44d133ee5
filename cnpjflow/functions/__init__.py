"""Cleansing rules (SQL text), the table jobs built on them, and their SQL-function registration."""
