"""Credit risk: profile and clean applicant records, train tree ensembles, evaluate by cost.

Applicants are de-duplicated, split by a key hash, imputed with medians fitted on
training rows only, and scored by a random forest or gradient-boosted trees chosen
by 5-fold search on class-1 F1.  ROC, AUC and an expected-cost curve turn a score
into a flagging threshold.
"""

from meridian.plans.credit.jobs import *
