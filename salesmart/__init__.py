"""salesmart: a sales warehouse built as Spark jobs.

Raw CSV exports and REST responses are validated against feed contracts, staged,
loaded into a normalised store and a star schema, and summarised by KPI queries.
Every step is a DataFrame transformation; only the load plans and sinks write.
"""

__version__ = "0.1.0"
