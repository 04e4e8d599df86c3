"""The jobs: each is a function of ``(spark, folder, **parameters)`` that reads the feed's tables
from ``folder`` and returns a DataFrame (writing its outputs first where the job has side effects).
"""
