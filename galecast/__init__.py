"""Weather and delivery-logistics curation on Apache Spark.

Typed ingest of landed text, cleaning, upserts and versioned tables, weather reports and proximity
filters, delivery weather risk, model-backed structuring of text and documents, and evaluation of model
output. Everything is written with the DataFrame and Spark SQL APIs.
"""

__version__ = "0.1.0"
