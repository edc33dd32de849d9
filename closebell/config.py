"""Default parameters of the news-to-session feature jobs.

Every job takes these as keyword arguments; the values here are the defaults.
"""

from __future__ import annotations

# Study period, inclusive, as UTC calendar dates.
STUDY_START = "2010-01-01"
STUDY_END = "2025-12-31"

# Exchange whose sessions the features are keyed by, its zone and regular close.
EXCHANGE = "XNYS"
EXCHANGE_TZ = "America/New_York"
REGULAR_CLOSE = "16:00"

# Range of the day calendar built from the closure table; padded past the study
# period so that news after the last close still finds its next session.
CALENDAR_START = "2009-01-01"
CALENDAR_END = "2027-12-31"

# Classifier input: white space collapsed, then cut to this many code points.
MAX_TEXT_CHARS = 4000

# Metadata keys naming the publisher, tried in this order before `dataset`.
SOURCE_KEYS = (
    "publisher",
    "publication",
    "source",
    "source_norm",
    "outlet",
    "source_domain",
    "news_outlet",
)

# Every metadata key the jobs read from `extra_fields`.
METADATA_KEYS = ("date_trading",) + SOURCE_KEYS + ("dataset",)

# The three datasets of the feed, in chart order, with their display labels.
SUBSET_ORDER = (
    "sp500_daily_headlines",
    "nyt_articles_2000_present",
    "reddit_finance_sp500",
)
SUBSET_LABELS = {
    "sp500_daily_headlines": "S&P 500 Daily Headlines",
    "nyt_articles_2000_present": "New York Times Articles",
    "reddit_finance_sp500": "Reddit Finance SP500",
}

# Subsets whose rows must contain a market keyword to be scored; all other
# subsets are finance-only already and are kept whole.
FILTERED_SUBSETS = ("nyt_articles_2000_present",)

# Market keywords of the relevance filter: literal, lower-case substrings with
# no word boundaries. Entries ending in a space need that space to match.
MARKET_KEYWORDS = (
    "stock", "market", "s&p", "s.p.", "spy", "nasdaq", "dow jones", "nyse",
    "wall street", "investor", "trading", "trader", "earnings", "revenue",
    "profit", "dividend", "merger", "acquisition", "ipo", "bond", "treasury",
    "yield", "inflation", "interest rate", "federal reserve", "the fed ",
    "gdp", "recession", "economic", "economy", "fiscal", "monetary", "bank",
    "banking", "hedge fund", "private equity", "venture capital",
    "bull market", "bear market", "rally", "selloff", "sell-off", "oil price",
    "crude oil", "commodit", "bitcoin", "crypto", "quarter", "quarterly",
    "fiscal year", "annual report", "ceo ", "cfo ", "chief executive",
    "chief financial", "share price", "market cap", "valuation", "dow ",
    "ftse", "index fund", "etf ", "mutual fund",
)

# Word lists of the lexicon classifier, the offline stand-in for a model.
LEXICON_POSITIVE = ("gains", "surge", "beat")
LEXICON_NEGATIVE = ("losses", "plunge", "slump")

# Closures that no weekday or holiday rule predicts (storms, national mourning).
NYSE_UNSCHEDULED_CLOSURES = ("2012-10-29", "2012-10-30", "2018-12-05", "2025-01-09")

# The same lists with the words' other forms, for rescoring.
LONG_LEXICON_POSITIVE = ("gains", "gained", "surge", "surged", "beat", "beats")
LONG_LEXICON_NEGATIVE = ("losses", "plunge", "plunged", "slump", "slumped")

# Last date whose sessions count in the source statistics of live features: the
# date up to which the trading agent was trained.
FREEZE_DATE = "2022-12-31"

# Last event year whose labels the fast scorer learns from.
TRAINING_THROUGH_YEAR = 2022

# Sessions in a trailing week and month.
TRAILING_SESSIONS = (5, 21)

# Without an article for this long, a source's burst of news is over.
BURST_GAP = "6 hours"

# Sessions in one observation of the trading agent.
OBSERVED_SESSIONS = 20

# Terms listed per session.
SESSION_TOPICS = 5

# A delivery is suspect if a fault's share of a dataset's rows rises by more than
# this; datasets with fewer delivered rows are not judged.
SUSPECT_SHARE = 0.1
SUSPECT_LEAST_ROWS = 30

# When the exchange opens, local time.
REGULAR_OPEN = "09:30"
