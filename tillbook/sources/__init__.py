"""Readers for workbook and CSV export folders, sales line tables and mapping tables."""
