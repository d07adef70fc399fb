"""Readers for the landed tables, landed CSV files and the series API."""
