"""Feedloom turns nested JSON feeds from business systems into clean relational tables with Spark."""

from feedloom.plans.evolve import EvolvingStore
from feedloom.plans.transform import transform_records, transform_table
from feedloom.rules import Rules
from feedloom.session import build_session
from feedloom.sinks.catalog import CatalogDestination
from feedloom.sinks.destination import load_family
from feedloom.sinks.folder import FolderDestination
from feedloom.sources.feeds import LandedFeed, LiveFeed
from feedloom.sources.http import Service
from feedloom.sources.registry import Entity
from feedloom.sources.windows import Period

__version__ = "0.1.0"

__all__ = [
    "CatalogDestination",
    "Entity",
    "EvolvingStore",
    "FolderDestination",
    "LandedFeed",
    "LiveFeed",
    "Period",
    "Rules",
    "Service",
    "build_session",
    "load_family",
    "transform_records",
    "transform_table",
]
