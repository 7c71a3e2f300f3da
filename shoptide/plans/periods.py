"""Default date ranges for the built-in reports."""

# Inclusive date range for the category report.
FIRST_REPORT_DATE = "2017-10-15"
LAST_REPORT_DATE = "2017-10-18"

# Models are trained on data from the first log date up to the split date, and evaluated on what follows.
FIRST_LOG_DATE = "2017-10-02"
SPLIT_DATE = "2017-10-19"
