"""Default parameters for stream summaries and graph clustering."""

# DGIM: number of rows a summary covers, and size in rows of the query window for counting ones.
HORIZON = 1000
WINDOW = 900

# Decaying window: fraction of each score lost per row, and the score below which an item is evicted.
DECAY_RATE = 1e-6
THRESHOLD = 0.5
TOP_K = 5

# Streaming: allowed lateness relative to the latest event time, and the interval between displayed results.
LATENESS_SECONDS = 3600
DISPLAY_SECONDS = 10

# Interval at which the exact top items are sampled for comparison.
SAMPLE_SECONDS = 5

# Graphs: minimum vertex degree kept by pruning, and maximum number of power iterations.
MIN_DEGREE = 7
POWER_ITERATIONS = 60
