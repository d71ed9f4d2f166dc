"""Consumer-complaint analytics on Spark: preparation, warehouse, marts, quality gates,
dashboard measures, export-file audits, streaming ingest, estimates and models.

Operators are DataFrame -> DataFrame functions in ``complaintlens.operators``; runnable
jobs that read a folder of input tables are in ``complaintlens.plans``.
"""
