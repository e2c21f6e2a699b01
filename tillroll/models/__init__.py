"""Models trained on Spark from the record table.

Predictive models train only on sales before a cutoff date and score the rest, so their predictions
can be evaluated against the recorded values without data leakage.
"""

# MLlib requires an iteration limit. This one is so high that only the tolerance stops training.
UNTIL_CONVERGED = 2**31 - 1
