"""hearth: housing-market warehouse jobs on Apache Spark.

The package turns raw housing-market feeds (appraisal statistics per census
tract, listing inventory, a sales market tracker, a wide monthly home value
index and a world postal-code list) into a fact table keyed by (zip, year) and
a zip-code dimension, validates both, and offers analytics over them.

Layout:

* ``functions``  - column expressions (parsing zips, NaN handling, dates, geo)
* ``operators``  - generic DataFrame -> DataFrame building blocks
* ``sources``    - readers for delimited, gzip, ZIP and XLSX inputs, the seven
                   publisher feeds read into the input tables, and the
                   snapshot table store with its quality gate
* ``plans``      - the warehouse table builders and analytic queries
* ``streaming``  - incremental ingest and keyed upserts with Structured Streaming

``python -m hearth`` runs the monthly refresh from the command line.
"""

from hearth.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
