"""Parameters the packaged queries run with when called as (spark, tables_folder).

A scheduler passes its own instant; these defaults report on the close of the shop's sales
history so that runs are repeatable.
"""

# Instant the reports are taken at (UTC).
AS_OF = "2026-06-30T12:00:00+00:00"
# Start of the period for the period reports (margins, category sales, export).
SINCE = "2026-06-01T00:00:00+00:00"
# Text typed into the till search box and the receipt search.
SEARCH_TEXT = "milk"
RECEIPT_SEARCH_TEXT = "till"
# A scanned barcode and a typed login name.
SCANNED_CODE = "6000000000035"
LOGIN_NAME = "TILL.FRONT1"
# The staff member whose receipt history page is shown.
VIEWER_ID = 3
