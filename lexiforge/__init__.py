"""Dictionary-free word discovery on Spark.

Finds the character sequences of unsegmented text that behave like words:
they are frequent, cohesive (far more frequent than any two-way split of
them predicts) and free (varied characters on both sides).  Every stage is
a DataFrame operator built from Spark's own expressions.
"""

from lexiforge.params import DRAFT_PARAMS, WordParams

__all__ = ["WordParams", "DRAFT_PARAMS"]
