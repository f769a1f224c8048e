"""marketlens: commerce, price, load and text analytics as lazy Spark DataFrame operators.

Operators take DataFrames and parameters and return DataFrames; nothing is collected to the
driver. ``marketlens.plans`` wires the operators to a folder of Parquet tables, one function
``name(spark, data_dir)`` per report.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
