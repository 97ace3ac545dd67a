"""Jobs over a data folder: each reads the input tables and composes operators.

Every public function here takes ``(spark, data_dir)`` plus optional parameters
and returns a DataFrame.
"""
