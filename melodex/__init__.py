"""melodex: Spark-native cleaning, profiling, modelling and evaluation of listening data.

The library works on three kinds of tables: user-item interaction counts, numeric item
features with class labels, and the raw text files they are ingested from. Every operator
takes and returns Spark DataFrames, so the work is planned by Catalyst and runs on the
cluster; only schemas, class counts, cutoffs and model parameters reach the driver.

Subpackages:

- ``functions``: column expressions (keyed hashing, id normalisation, log field slicing).
- ``sources``: readers for delimited files, logs and attribute files.
- ``operators``: cleaning, activity statistics, sampling, features, models, metrics.
- ``plans``: end-to-end jobs over a data folder, one function per named job.
- ``streaming``: incremental and streaming versions of the cleaning and totals jobs.
"""

__version__ = "0.1.0"
