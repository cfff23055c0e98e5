"""Job postings: flatten search results, clean them, and measure what analyst jobs ask for.

Results are trimmed and sanitised, dates parsed, repeats removed and the table
written as pipe-delimited text; queries count titles and employers, filter
postings by search words, count skill mentions against a small taxonomy, and
extract the main text of fetched posting pages.
"""

from meridian.plans.postings.jobs import *
