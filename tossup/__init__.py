"""Compare and score forecasts of two-sided contests with Apache Spark."""

import sys

from pyspark import cloudpickle

from tossup.spec import DEFAULT_SPEC, ContestSpec, ReportRules, Side

# Pickle the few Python task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_SPEC", "ContestSpec", "ReportRules", "Side"]
