"""perkfit: behavioural customer segmentation for a travel-booking site, on Spark.

The library turns raw session, user, flight and hotel tables into an active
customer cohort, fifty-two behavioural features per customer, a perk-fit
score per reward perk and one assigned perk per customer, plus the reports,
data-quality checks, clustering comparisons and campaign read-outs around
that assignment.  Every step is a lazy ``DataFrame -> DataFrame`` function so
that Catalyst can prune, push down and plan the whole chain at once.
"""

from perkfit.config import CohortRule, PERKS, PROFILE_FEATURES

__all__ = ["CohortRule", "PERKS", "PROFILE_FEATURES"]
__version__ = "0.1.0"
