"""prepkit: Spark DataFrame operators for preparing, profiling and segmenting tabular data.

The library turns a classic single-machine data-preparation workflow (acquire and join,
profile, handle nulls and outliers, encode, split and scale, test hypotheses, cluster and
describe the clusters) into lazy Spark DataFrame operators that scale with the data.

Subpackages:
    sources    -- table readers, CSV and JDBC scans, the cached acquire
    functions  -- column expressions and small numeric helpers
    operators  -- DataFrame-in, DataFrame-out operators (profile, missing, outliers, ...)
    plans      -- the end-to-end jobs over the property, shopper, survey and flower tables
    streaming  -- the incrementally maintained latest-sale table
"""

__version__ = "0.1.0"
