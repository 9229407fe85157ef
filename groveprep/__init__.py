"""groveprep: turn raw orchard sensor time series into ML-ready datasets on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` building blocks:

* ``groveprep.sources``   - declared-schema readers, CSV layouts, SQL text, dataset sinks
* ``groveprep.functions`` - zone-free column expressions (timestamps, keys, soil physics)
* ``groveprep.operators`` - cleaning, joins, resampling, screening, reshaping, ML preparation
* ``groveprep.plans``     - the depth and fusion pipelines composed from the operators
* ``groveprep.streaming`` - Structured Streaming curation of the probe feed
* ``groveprep.jobs``      - one function per named job, ``(spark, root) -> DataFrame``
* ``groveprep.runtime``   - the shared checkpoint folder and lineage cuts
"""

__version__ = "0.1.0"
