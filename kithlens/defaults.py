"""Default analysis parameters. Each can be overridden per job."""

# Reference time, in epoch seconds, for measuring idle time.
NOW = 1_000_000

# Days without an access after which a person is considered inactive.
IDLE_DAYS = 5

# Number of entries in each top-k ranking.
TOP_K = 8

# Profile text is right-padded to ten characters, and comparisons include the padding.
NATIONALITY = "British   "

# Maximum gap, in seconds, between consecutive accesses in the same session.
SESSION_GAP = 1800
