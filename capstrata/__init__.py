"""Spark jobs that ingest, validate, tier, publish and analyse dated snapshots of a crypto-asset market.

A *run* is one snapshot, identified by its date ``ds``. Every operator handles any number of runs at
once, and none assumes that the rows of a run, an asset id or a ticker fit in a single task.
"""

from capstrata.settings import Rules
from capstrata.sources.warehouse import Warehouse

__all__ = ["Rules", "Warehouse"]
