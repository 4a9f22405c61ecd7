"""wardstat: readmission-risk analytics on Spark.

The package turns raw hospital-encounter feeds into a study cohort, profiles
it, prepares model inputs, trains and evaluates three binary classifiers, and
monitors deployed risk scores.  Every step is a DataFrame-to-DataFrame
function, so Catalyst plans the work and it scales with the cluster.

Layout:

- ``functions``: column expressions (placeholders, age bins, labels, CSV cells).
- ``sources``: table readers, the CSV extract parser, materialised tables and
  the report sink.
- ``operators``: cleaning, profiling, sampling, features, models and metrics.
- ``plans``: composed jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: incremental versions of the cohort, join and monitor jobs.
"""

from wardstat.spec import StudySpec

__all__ = ["StudySpec"]
