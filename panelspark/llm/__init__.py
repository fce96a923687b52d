"""Operators for preparing language-model training text, and the jobs that apply them.

Each module holds one operator with its general interface and, below it, the
named job ``job(spark, data_dir) -> DataFrame`` that applies it to a whole
table. Functions that run on executors are pickled by value, so executors need
only the third-party libraries.
"""

from panelspark.session import ship_to_workers

ship_to_workers(__name__)
