"""Incrementally load operational tables into an analytical marketing model with Spark."""

from tidemark.audit import Position
from tidemark.model.inputs import Inputs, Rules
from tidemark.plans.cleanse import cleanse
from tidemark.plans.load import LoadOptions, load, load_all
from tidemark.session import build_session
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.parquet import ParquetFolder

__all__ = [
    "Inputs",
    "LoadOptions",
    "ParquetFolder",
    "Position",
    "Rules",
    "Warehouse",
    "build_session",
    "cleanse",
    "load",
    "load_all",
]
