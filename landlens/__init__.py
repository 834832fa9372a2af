"""landlens: property-listing market analytics on Spark.

Batch views, a market-analysis job, data-quality reports, crawled-card
extraction and Structured Streaming jobs over listings of houses for sale.
Every job is a DataFrame plan; see README.md for the list.
"""

__version__ = "0.1.0"
