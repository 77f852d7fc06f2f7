"""Motor-carrier lien analytics on Spark.

The library crosses the federal motor-carrier census with state lien (UCC)
registries and scores every carrier by whether it already has a lender and how
soon that lien expires. Everything is expressed as DataFrame and Spark SQL
plans so that the same code runs on a laptop and on a large cluster:

* ``lienlens.functions`` - column expressions (cleaning, parsing, scoring rules)
* ``lienlens.operators`` - DataFrame-to-DataFrame transforms (carriers, registry,
  linkage, merges, master, reports, leads, sampling)
* ``lienlens.sources``   - table readers and file/JDBC/paged-API connectors
* ``lienlens.plans``     - runnable jobs taking ``(spark, base_dir)``
* ``lienlens.streaming`` - restartable Structured Streaming jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
