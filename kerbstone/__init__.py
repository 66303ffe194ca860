"""Kerbstone: telemetry ingest, a feature store, alerting and their supporting jobs on Spark."""

from kerbstone.session import get_session

__version__ = "0.1.0"
__all__ = ["get_session"]
