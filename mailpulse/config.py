"""Default parameters of the study.

These values define results: changing one changes the output of the jobs that
use it, so every operator takes them as arguments with these defaults.
"""

from datetime import date

# The dataset footer: eleven asterisks, a line feed and the publisher's tag.
FOOTER_MARKER = "*" * 11 + "\n" + "MAILSET v2"

# Archive members holding messages live in folders whose name contains this.
MESSAGE_FOLDER_MARKER = "text_0"

# Cleaned bodies of this many code points or fewer are dropped.
MIN_BODY_CHARS = 10

# Only this many leading code points of a body are split into sentences.
MAX_SENTENCE_CHARS = 250

# Sentence classes run from 0 (very negative) through 2 (neutral) to 4.
NEUTRAL_CLASS = 2
MIN_CLASS = 0
MAX_CLASS = 4

# Daily means count messages dated in this window (inclusive).
SERIES_FIRST_DAY = date(1997, 1, 1)
SERIES_LAST_DAY = date(2003, 12, 31)

# Statistics and correlations use this window (inclusive).
STATS_FIRST_DAY = date(1998, 1, 1)
STATS_LAST_DAY = date(2002, 12, 31)

# Exponential smoothing spans.
CLOSE_SPAN = 5
SENTIMENT_SPAN = 50
MAILBOX_SENTIMENT_SPAN = 100

# Spam filtering: messages at or above this spam probability are dropped.
SPAM_THRESHOLD = 0.9
SPLIT_SEED = 11
TRAIN_FRACTION = 0.6
SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.01

# Name of the overall series wherever series of several mailboxes are mixed.
OVERALL_SERIES = "FULL"

# Small fixed tables (roster, word lists) are turned into literals inside
# expressions when they hold at most this many rows; larger ones take an
# exact join-based path instead.
MAX_INLINE_ROWS = 20000
