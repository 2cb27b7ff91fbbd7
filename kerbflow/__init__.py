"""Batch and streaming analytics for a city's taxi fleet, on Apache Spark."""

from kerbflow.plans.lakehouse import Lakehouse
from kerbflow.plans.sandbox import Sandbox
from kerbflow.settings import City, Namespaces, Settings

__all__ = ["City", "Lakehouse", "Namespaces", "Sandbox", "Settings"]
