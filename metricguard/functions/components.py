"""Component classes used to route readings to rules and views.

Matching is exact and case-sensitive; the core prefix is the literal text
``CPU_`` (no LIKE wildcard).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CPU_TOTAL = "CPU_TOTAL"
CORE_PREFIX = "CPU_"
RAM = "RAM"
DISK = "DISK"


def is_core(component: Column) -> Column:
    """Any id starting with ``CPU_`` other than ``CPU_TOTAL`` (e.g. CPU_3, CPU_TEMP)."""
    return F.startswith(component, F.lit(CORE_PREFIX)) & (component != F.lit(CPU_TOTAL))


def component_class(component: Column) -> Column:
    return (F.when(component == F.lit(CPU_TOTAL), F.lit("cpu_total"))
            .when(is_core(component), F.lit("core"))
            .when(component == F.lit(RAM), F.lit("ram"))
            .when(component == F.lit(DISK), F.lit("disk"))
            .otherwise(F.lit("other")))
