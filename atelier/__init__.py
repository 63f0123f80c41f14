"""Warehouse and monthly customer reporting for a handmade-goods marketplace, on Spark.

Four source systems describe the same business (customers ordering products from
craftsmen) in differently shaped tables.  The package conforms them into one staged
order feed, loads a star schema with keyed upserts and surrogate keys, checks its
integrity, and maintains a monthly customer report incrementally from a high-water
mark.  Every step is a DataFrame transformation; only scalars reach the driver.

Subpackages:
    sources     read and conform the eight source tables
    functions   column expressions shared by the jobs (dates, statuses, money)
    operators   table-level operators: upsert, keys, checks, report, sketches
    plans       the warehouse store and the batch jobs built from the operators
    streaming   the same feed, fact and report maintained from streamed orders
"""

__version__ = "0.1.0"
