"""Box-office analytics on Spark.

The package turns a daily box-office JSON feed, movie-code registry batches,
a movie catalog and monthly chart files into five validated movie tables,
and reports audience and sales by month, nation group, genre, production
year and distributor on top of them.

Layout:

* ``functions`` -- column expressions shared by every job (titles, genres,
  number parsing, feed-body parsing).
* ``sources``   -- typed table readers and writers, CSV layouts, the feed
  fetcher.
* ``operators`` -- DataFrame-in, DataFrame-out transformations.
* ``plans``     -- whole jobs that read tables under a root folder and return
  a DataFrame, plus DuckDB SQL stating what several of them return.
* ``streaming`` -- Structured Streaming forms of the feed and registry jobs.
"""

__version__ = "0.1.0"
