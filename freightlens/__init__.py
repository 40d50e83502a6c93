"""freightlens: shipment and vehicle-fuel analytics as composable Spark DataFrame operations.

Readers live in :mod:`freightlens.sources`, column expressions in
:mod:`freightlens.functions`, reports and transforms in :mod:`freightlens.operators`,
multi-step jobs (curated-table ETL, the delay model) in :mod:`freightlens.plans` and
continuous jobs in :mod:`freightlens.streaming`.
"""

__version__ = "0.1.0"
