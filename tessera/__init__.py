"""tessera: a Spark-native warehouse pipeline for operational change data.

Four operational databases (sales, payroll, CRM, stock) deliver their rows as
change events.  tessera routes and types those events, merges them into
current-state bronze tables, keeps Type 2 histories, builds facts, dimensions
and reports, applies validated bulk mutations, exports JSON and XML
documents, runs change-stream consumers and checks data quality -- all as
DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
