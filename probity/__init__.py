"""probity: supplier-integrity analytics for public procurement, on Spark.

The package turns landed sanction lists, company registries and legislator rolls into typed
tables, builds supplier profiles, ownership links, penalty histories, contract and bidding
summaries and a per-supplier risk scorecard, and publishes the results with validation, reject
capture and one backup generation.

Every public function maps DataFrames to DataFrames (or a Spark session plus a folder of tables
to a DataFrame, in :mod:`probity.runs`). Nothing is collected to the driver: the work is declared
with the DataFrame API and planned by Catalyst.

Layout:

* :mod:`probity.functions` -- column expressions (tax ids, text, dates, code tables).
* :mod:`probity.operators` -- reusable relational building blocks (reshaping, aggregation,
  joins, graph components).
* :mod:`probity.sources` -- readers for landed files: delimited, fixed-width, JSON, zip, HTML,
  workbooks and report pages, and JDBC.
* :mod:`probity.sinks` -- table writes, publication with backup, reject capture, key checks and
  the load log.
* :mod:`probity.plans` -- the registry, penalty, indicator, contract and bidding marts, the feed
  loads and the daily and monthly jobs.
* :mod:`probity.streaming` -- incremental versions of the registry load, the purchase summary
  and the penalty counts.
"""

__version__ = "0.1.0"
