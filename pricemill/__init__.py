"""A price-index warehouse and inflation analytics on Apache Spark.

The packages are layered, listed here from lowest to highest:

``functions``  column expressions
``operators``  DataFrame-to-DataFrame transforms
``models``     forecasting, regression, clustering and similarity search
``sources``    I/O for published files, the warehouse, backups and databases
``jobs``       batch jobs that read and write a warehouse
``streaming``  streaming jobs that process files as they arrive
``plans``      predefined end-to-end queries over a directory of published files
"""

__version__ = "0.1.0"
