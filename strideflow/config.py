"""Column names and default parameters shared by every job."""

# The six accelerometer channels, in feature order.
CHANNELS = ("back_x", "back_y", "back_z", "thigh_x", "thigh_y", "thigh_z")
LABEL = "label"

# Header expected in a recording file, in order; timestamp is optional.
EXPECTED_HEADER = ("timestamp", "back_x", "back_y", "back_z",
                   "thigh_x", "thigh_y", "thigh_z", "label")
OPTIONAL_COLUMNS = ("timestamp",)

# Defaults of the preprocessing, split and model parameters.
WINDOW_SIZE = 20
SELECTED_LABELS = (1, 6, 7)
UNDERSAMPLE = True
UNDERSAMPLE_SEED = 42
TEST_SIZE = 0.3
SPLIT_SEED = 42
FOREST_TREES = 100
FOREST_SEED = 42
LOGISTIC_MAX_ITER = 1000
SVM_C = 1.0
LOGISTIC_C = 1.0
# Models fitted at the same time; their jobs share the cluster.
PARALLEL_FITS = 4
MODEL_NAMES = ("random_forest", "logistic_regression", "svm")

# Lines per ordering block: blocks are the unit of parallelism when rows are
# numbered, and the block table (one row per block) is what gets broadcast.
ORDINAL_BLOCK = 1 << 16
# Lines that one task numbers, about; they bound its memory.
ORDINAL_TASK_ROWS = 300_000

# Upper bound on file-list rows for which the loaded-file table is broadcast.
BROADCAST_MAX_FILES = 2_000_000
# Rows of the sample that gives the borders of a random forest's bins, at most.
BIN_ROWS = 100_000

# The loggers take a line every 20 ms.
LINE_MICROS = 20_000
# Lines per chunk when the recording clock is joined; the chunk is the unit of parallelism.
CLOCK_CHUNK = 1 << 20

# Rows of the sample that the SVM's search starts from, at most; they fit in the driver.
SVM_START_ROWS = 50_000
# The same for the logistic regression.
LOGISTIC_START_ROWS = 50_000
# Folds whose held-out margins calibrate the SVM's probabilities.
SVM_FOLDS = 5
