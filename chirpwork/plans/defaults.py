"""Default parameters of the ready-made jobs.

The dashboard's searches take these as user input; the jobs fix one value
each so that a run is repeatable.
"""

from __future__ import annotations

import datetime as dt

# The analysis month of the election crawl.
START = dt.date(2020, 10, 1)
END = dt.date(2020, 10, 31)

# Where the month is split to see who changed their mind.
SPLIT = dt.date(2020, 10, 16)

# A day browsed page by page.
DAY = dt.date(2020, 10, 10)
PAGE = 1
PAGE_SIZE = 20

# A candidate search: the lower-cased full name and surname.  `port` also
# occurs inside other words, which the plain substring rule keeps.
KEYWORDS = ["lena port", "port"]

# A word-frequency search: regular expressions, ASCII case ignored; the
# second accepts either apostrophe.
PATTERNS = ["velden", "o['’]mallory"]

# A full-text search.
PHRASE = "debate on health care"

# A user search: part of a screen name, case ignored.
USER_NAME = "civic"
HEAD_ROWS = 100

# Texts shared by this many distinct authors count as coordinated.
MIN_AUTHORS = 3

# Sampling for manual labelling.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7

# Where the secret for pseudonyms is set, and the one used for trials without it.
SECRET_SETTING = "spark.chirpwork.secret"
TRIAL_SECRET = "for trials only"
