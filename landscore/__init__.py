"""landscore: Spark jobs that prepare property, school and district tables.

The package is a library of DataFrame functions. ``functions`` builds column
expressions, ``operators`` holds DataFrame-to-DataFrame steps, ``sources``
reads and writes tables, ``plans`` composes them into end-to-end jobs and
``streaming`` runs the incremental versions of the parcel and tile jobs.
"""

__version__ = "0.1.0"
