"""Names and defaults shared by all stages, keeping labels consistent from ingestion to reporting."""

NEGATIVE, POSITIVE = 0, 1
LABELS = (NEGATIVE, POSITIVE)

# Class folder names, indexed by label. The infected class is the positive one, although it sorts first.
CLASS_NAMES = ("Uninfected", "Parasitized")

TRAINING = "training"
VALIDATION = "validation"
TEST = "test"
SUBSETS = (TRAINING, VALIDATION, TEST)

# Column prefix for each subset in the training history.
HISTORY_PREFIXES = {TRAINING: "train", VALIDATION: "val"}

VALIDATION_FRACTION = 0.2
TEST_FRACTION = 0.15

SEED = 42
THRESHOLD = 0.5
IMAGE_SIZE = 128
BATCH_SIZE = 32
LEARNING_RATE = 0.001

# Early stopping and learning rate reduction when validation loss plateaus.
EARLY_STOPPING_PATIENCE = 5
PLATEAU_PATIENCE = 3
PLATEAU_MIN_DELTA = 1e-4
PLATEAU_FACTOR = 0.5
MIN_LEARNING_RATE = 1e-7

# Stored tensors are far larger than their source images, and zstd compresses floats better than Parquet's default.
TENSOR_COMPRESSION = "zstd"
