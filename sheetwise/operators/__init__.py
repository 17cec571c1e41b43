"""Building blocks over DataFrames: upload manifest, sheet decisions, row numbering, intervals."""
