"""Codes, labels and keys that have a fixed meaning in a published price-index panel."""

# Division code of the all-items index, and the state name used for the national series.
# Both series are supplied by the publisher and never derived from the others.
HEADLINE_DIVISION = "overall"
NATIONAL = "National"

# Default category name for rows with no label in the category dictionary, including headline rows.
FALLBACK_LABEL = "Overall"

# Number of code digits at the division level of the category dictionary.
DIVISION_DIGITS = 2

# Divisions used to compare states, keyed by output column name.
ESSENTIAL_DIVISIONS = {"food_cpi": "01", "housing_cpi": "04", "transport_cpi": "07"}

# The thirteen divisions that make up the headline basket.
BASKET_DIVISIONS = tuple(f"{code:02d}" for code in range(1, 14))

# Index level of every series in its base year.
BASE_LEVEL = 100.0

# Default target year for rebasing a series.
NEW_BASE_YEAR = 2024

# States with a headline index above this level are flagged as expensive.
HIGH_PRICE_LEVEL = 135.0

SERIES_KEY = ("state", "division")
OBSERVATION_KEY = ("state", "date", "division")
PANEL_COLUMNS = (*OBSERVATION_KEY, "index")

# Status values recorded in the audit log.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
