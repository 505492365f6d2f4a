"""shelfspark: a Spark-native grocery catalog engine.

Landed retailer API responses (product pages, menus, category trees, store
lists) are parsed with explicit schemas, validated, conformed to one catalog
record, translated once per distinct name and upserted into a stored catalog.
Stores are matched to map listings by title similarity to pick up ratings, and
per-store exports and run reports are built from the same landed data.

Every operator takes and returns DataFrames; the heavy lifting stays in
Catalyst expressions, joins, aggregations and windows.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
