"""rollcall: exam results rolled up through a school hierarchy, on Spark.

The package cleans a school registry and published candidate records, then
reports attendance, means, exact top-share statistics and score histograms for
every node of the country / county / locality / school hierarchy.  Every job is
a DataFrame plan; nothing is collected to the driver.

Layout:
    functions  column expressions (exact rounding, score cents, code parsing)
    sources    table, CSV, JSON and report readers and writers
    operators  cleaning, joins and statistics as DataFrame -> DataFrame steps
    plans      reports and report queries composed from the operators
    streaming  Structured Streaming jobs over published records
    jobs       one function per named job, taking (spark, tables_dir)
"""

__all__ = ["conventions"]
