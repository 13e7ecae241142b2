"""Spark-native estimation engine for weighted household labour-force survey data.

The package turns person-level survey waves into a monthly cube of weighted labour
measures (population, labour force, employment, unemployment, informality and an exact
weighted median income) over many demographic and geographic breakdowns, and offers
cube analytics, codebook handling and reconciliation against published figures.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's own
relational operators, so Catalyst plans, prunes and distributes all of the work.

Layout:

* ``functions``  column expressions: recodes, formality rules, text keys, periods, formats
* ``sources``    readers and writers: survey waves, codebook, cube store, official sheet
* ``operators``  relational building blocks: labels, measures, weighted median, cube, analytics
* ``plans``      end-to-end jobs and named queries over a folder of tables
* ``streaming``  incremental maintenance of the cube from a stream of deliveries
"""

__version__ = "0.1.0"
