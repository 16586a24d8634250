"""boardlake: a Spark-native lakehouse for auto-battler match data.

Raw API responses and match documents land in bronze tables; the
``operators`` package flattens them into deduplicated silver tables and
aggregates those into gold statistics; ``plans`` wires operators to the
tables of a directory; ``sources``, ``sinks`` and ``streaming`` hold the
I/O edges.
"""

__all__ = ["session"]
