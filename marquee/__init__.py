"""marquee: Spark-native cleaning, profiling and trend analysis for title catalogs.

The package is layered:

* ``functions``  - column expressions (cleaning, parsing, splitting, rounding);
* ``operators``  - generic ``DataFrame -> DataFrame`` building blocks that know
  nothing about catalogs (profiles, modes, weighted explode, skew-safe
  sequence scans, graph components, set-similarity joins);
* ``sources``    - readers and writers (Parquet tables, CSV, raw CSV lines,
  warehouse tables, search-index bulk files);
* ``plans``      - the catalog reports and jobs composed from the above;
* ``streaming``  - Structured Streaming jobs over the catalog change feed.
"""

__version__ = "0.2.0"
