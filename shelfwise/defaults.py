"""Business settings shared across jobs, mostly used as default argument values."""

# Rolling window lookback, in days before the run date.
WINDOW_DAYS = 30
LONG_WINDOW_DAYS = 90
TRENDING_DAYS = 2

# Maximum gap, in whole minutes, for two events in a session to count as a co-occurrence, and the
# minimum number of co-occurrences for two products to be considered related.
MAX_GAP_MINUTES = 30
MIN_CO_OCCURRENCES = 2

# Recommendation list size, model candidates retrieved per result, and the weights of the
# predicted rating and the category prior in the blended score.
TOP_K = 10
CANDIDATES_PER_RESULT = 3
ALPHA = 0.7
CATEGORY_WEIGHT = 0.1

# Matrix factorization hyperparameters.
FACTORS = 32
L2_REGULARIZATION = 0.1
MAX_ITERATIONS = 20

# Target recall of approximate vector search, relative to exact search.
TARGET_RECALL = 0.95
