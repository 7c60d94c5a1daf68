"""Ship Python task code to executors without installing the package there.

Functions passed to ``mapInPandas`` or ``applyInPandasWithState`` are pickled
by reference to their module by default, which would require the package on
every executor.  Modules holding such task code register themselves here to
be pickled by value; executors then need only pandas, numpy and pyarrow.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
