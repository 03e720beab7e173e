"""Estimate greenhouse heating and ventilation demand and its cost at electricity spot prices.

The package is layered; each layer imports only from those listed before it:

``functions``  column expressions: the control rule, decimal arithmetic, timestamps, JSON
``sources``    input tables, the warehouse, landing directories, web services, databases
``operators``  ``DataFrame -> DataFrame`` transformations
``jobs``       batch jobs that read and publish warehouse tables
``streaming``  Structured Streaming equivalents of the batch jobs
``plans``      predefined queries with the signature ``(spark, data_dir) -> DataFrame``
"""

from spotheat.functions.rules import Rules
from spotheat.session import build_session
from spotheat.sources.inputs import Inputs
from spotheat.sources.warehouse import Warehouse

__all__ = ["Inputs", "Rules", "Warehouse", "build_session"]
