"""cafebooks: ledger analytics for cafés and small shops, written as Spark jobs.

Stores keep their books in spreadsheet workbooks (purchases, costs, receipts,
sales and a separate cash book). This package turns the raw, dirty sheet rows
into typed ledger entries and computes the monthly, annual, weekly and
date-range closings, balances, profits, breakdowns and shares that the
stores' reports are made of -- for every store in one distributed job.

Layout:

- ``cafebooks.sources``   -- reading raw ledger tables, workbook files and the
  store directory; selecting current rows; conforming; writing outputs.
- ``cafebooks.functions`` -- Column expressions (amount parsing, week keys,
  Portuguese money and percent formatting).
- ``cafebooks.operators`` -- DataFrame -> DataFrame operators over entries.
- ``cafebooks.plans``     -- reports and ready-made jobs over a tables folder.
- ``cafebooks.streaming`` -- incremental and streaming maintenance of entries
  and of the monthly balance.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
