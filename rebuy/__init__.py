"""rebuy: repeat-purchase prediction on Spark.

Turns a shopping activity log and shopper profiles into ten features per
shopper-merchant pair, cleans and fills missing values, makes repeatable
training splits, trains and tunes Spark ML classifiers (boosted trees,
logistic regression, decision trees, random forests, neural networks,
Real AdaBoost and a stacked ensemble) and exports a class-1 probability for
every candidate pair.

Subpackages:

- ``sources``: reading the input tables and the late CSV exports, writing
  predictions.
- ``functions``: column expressions shared by several operators.
- ``operators``: DataFrame -> DataFrame building blocks (cleaning,
  aggregates, joins, forward fill, splits, profiling, dedupe, log merge).
- ``models``: estimators that Spark ML lacks (Real AdaBoost, importance
  selection, stacking) and helpers around the built-in ones.
- ``plans``: end-to-end jobs that read a folder of tables and return a
  DataFrame.
- ``streaming``: Structured Streaming versions of the log load and the
  incremental aggregates.
"""

__version__ = "0.1.0"
