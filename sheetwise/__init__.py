"""sheetwise: Spark jobs for spreadsheet work logs of translation review."""
