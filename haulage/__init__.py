"""Freight analytics on Spark.

The package loads a road-freight carrier's operational tables (shipments,
routes, vehicles, crews, clients, places and cargo types), checks them,
builds a star-schema warehouse from them and answers the carrier's
reporting questions on either model, all as DataFrame plans.

Layout:
    schema      declared table schemas, keys, references and limits
    session     session defaults and the shared scratch folder
    sources     typed reads, the operational store, warehouse snapshots
    functions   column helpers where Spark's defaults differ from the reports
    operators   reusable DataFrame operators (current records, dense keys,
                interval overlaps, graph search, top-k with ties)
    plans       the jobs and reports themselves
    streaming   Structured Streaming views of the shipment feed
"""

__version__ = "0.1.0"
