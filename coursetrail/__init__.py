"""coursetrail: a Spark warehouse and report engine for learning-management records.

A daily job copies users, courses, enrolments and course grades from LMS
exports into a warehouse that keeps their history and sets aside rows that
fail integrity checks; reports answer name searches, rosters, grade listings
and chart-ready grade series over it.
"""

__version__ = "0.1.0"
