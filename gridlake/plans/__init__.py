"""Jobs: operators composed over stored tables, taking (spark, folder)."""
