"""libroflow: Spark jobs that turn raw bibliographic and lending dumps into library tables.

The package is organised by role:

* ``sources``   - readers for dump lines, activity logs, checkout arrays and CSV exports.
* ``functions`` - Column-level cleaning and parsing (text, ISBN, measures, names, vectors).
* ``operators`` - reusable DataFrame operators (dense ids, first-per-key, graph components,
  sketches, seeded row expansion, versioned writes).
* ``plans``     - the catalogue, activity and circulation jobs, reports, integrity checks and
  table maintenance, composed from the pieces above.
* ``streaming`` - Structured Streaming variants of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.3.0"
