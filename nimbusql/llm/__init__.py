"""Operations of training-data pipelines: cleaning, deduplication, scanning, mixing, encoding.

Each module holds one operator with its general interface and, below it, the
job that applies the operator to a folder of tables. Nothing else in the
library imports this subpackage.
"""
