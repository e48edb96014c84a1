"""Retail sales analytics on PySpark: builds a star schema, live views and reports from source files."""

from mostrador.jobs.refresh import refresh
from mostrador.plans.model import Model, StoredModel
from mostrador.session import build_session
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.silver import OnViolation

__all__ = [
    "Model",
    "OnViolation",
    "StoredModel",
    "Warehouse",
    "build_session",
    "refresh",
]
