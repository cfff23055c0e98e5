"""Citation networks: parsed bibliographic records to co-author and descriptor graphs.

The descriptive branch counts languages, descriptors and keywords, measures which
descriptor pairs co-occur more often than chance (Yates-corrected chi-square),
builds the co-author graph and its clustering by language group, and measures
path lengths.  The predictive branch splits records, builds weighted co-author
graphs per side, ranks authors by PageRank, featurises pairs of top-ranked
authors and trains a class-balanced boosted classifier to predict links.
"""

from meridian.plans.citations.jobs import *
