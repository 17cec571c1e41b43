"""Readers and writers: raw tables, uploaded workbook files, the interchange CSV."""
