"""Composite keys for the entities in the archive.

A publisher issues *releases*. A release contains one *report* per dataset, delivered as one or more
*sheets*; the sheet whose file name sorts last is current. A report's values for one country form a
*series*, and a *fact key* identifies the same figure across all releases of a publisher.
"""

RELEASE = ("publisher_id", "release_id")
FILE = (*RELEASE, "file_name")
REPORT = (*RELEASE, "dataset")
SHEET = (*REPORT, "file_name")
SERIES = (*REPORT, "section", "country")
FACT_KEY = ("publisher_id", "dataset", "section", "country", "period_year")
INDICATOR = (*RELEASE, "indicator_name")
