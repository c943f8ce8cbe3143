"""voxelmill: preprocessing of multi-channel 3-D microscopy recordings on Apache Spark.

Recordings arrive as one row per (file, page, channel) plane.  The library
selects time points, depth slices, channels and regions, estimates the
background from blank recordings or from the data itself, bins and corrects
the pixels, assembles volumes, and exports them, for a whole session of
recordings in one distributed plan.

Modules:
    functions   column expressions (paths, Python slice rules, levels, names)
    operators   DataFrame -> DataFrame operators on planes and backgrounds
    sources     tables, file listings, manifests, NRRD and TIFF export
    plans       request-driven pipelines and reports
    streaming   Structured Streaming versions of the arrival-driven jobs
    jobs        every job bound to a folder of Parquet tables
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so executors
    # need no installed copy of it for mapInArrow / applyInPandas callbacks.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
