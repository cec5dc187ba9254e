"""tripdq: clean trip batches and monitor their quality with Spark.

The library is a set of ``DataFrame -> DataFrame`` functions:

* ``tripdq.sources``   read batches, recognise their layout, publish tables.
* ``tripdq.functions`` column expressions shared by the operators.
* ``tripdq.operators`` cleaning steps, quality suites, metrics, anomaly detection.
* ``tripdq.streaming`` incremental ingest and running quality counts.
* ``tripdq.plans``     the batch job and ready-made queries over a folder of tables.
"""

from tripdq.sources.layouts import LAYOUTS, Layout, detect_layout
from tripdq.operators.cleaning import clean_layout
from tripdq.operators.quality import DEFAULT_SUITE, STRICT_SUITE, Check, evaluate_suite

__all__ = [
    "LAYOUTS",
    "Layout",
    "detect_layout",
    "clean_layout",
    "DEFAULT_SUITE",
    "STRICT_SUITE",
    "Check",
    "evaluate_suite",
]
