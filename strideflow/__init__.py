"""strideflow: activity-recognition data work on Spark.

Labelled accelerometer recordings are read per file, numbered in file-list and
line order, cut into fixed-size windows (channel means and majority label),
filtered and balanced, split by label, and used to train and evaluate
random-forest, logistic-regression and linear one-vs-one SVM classifiers.
Everything runs as DataFrame plans and Spark ML fits; the driver only sees
small summaries (per-label counts, model weights).
"""

__all__ = ["config"]
