"""Table I/O: declared schemas, table namespaces, and scratch space on shared storage."""

from hexcast.sources.namespace import Namespace
from hexcast.sources.schemas import SchemaError
from hexcast.sources.scratch import materialize
from hexcast.sources.table import KeyViolation, Table, in_few_files

__all__ = [
    "KeyViolation",
    "Namespace",
    "SchemaError",
    "Table",
    "in_few_files",
    "materialize",
]
