"""pairlab: Spark-native preparation and evaluation of machine-learning
datasets built from measurements on pairs of entities (cell lines and
drugs), plus analysis of the training runs made on them.

Sub-packages:

* ``sources``   - readers and writers for the project's tables and file formats.
* ``functions`` - column expressions (labels, number formats, learning-rate schedules).
* ``operators`` - DataFrame-to-DataFrame building blocks (cohort, features,
  ranking, splits, scaling, scores, run histories, profiling, models).
* ``plans``     - end-to-end jobs and the named queries over a folder of tables.
* ``streaming`` - Structured Streaming jobs over arriving response lines,
  predictions and training logs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
