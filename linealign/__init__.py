"""linealign: Spark jobs that turn OCR output and digital editions into training labels.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column -> Column``
functions. Sinks (file writers, stream queries) are the only parts with side effects.

* ``sources``   - readers for file listings, ALTO XML, editions and page scans
* ``functions`` - column functions: edition cleaning, alignment repairs and metrics, geometry
* ``operators`` - page assembly, witness lines, selection, n-grams, statistics, training sets
* ``plans``     - composed jobs: scoring, ALTO export and patching, label merging
* ``streaming`` - continuous ingest of OCR output
* ``jobs``      - one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
