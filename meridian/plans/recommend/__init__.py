"""Business recommendations from star ratings.

Per-business statistics, parsing of posted rating payloads, explicit-feedback
ALS, predicted ratings for posted pairs and the top unrated businesses (with at
least 25 ratings) for every requesting user.  Rating updates can also arrive as
a stream (see ``meridian.streaming.ratings``).
"""

from meridian.plans.recommend.jobs import *
