"""DataFrame -> DataFrame operators, one module per layer of the workflow.

prepare (raw export -> prepared extract), warehouse (landing, staging, enriched, fact,
dimensions), marts, analysis, summaries, profiling, quality (checks, suite, gate,
reconciliations), dashboard (sheets and measures), export_audit (per file and per
complaint-version audits), estimates (sketches and quantiles), models (risk score and
forecast).
"""
