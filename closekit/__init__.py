"""Month-end close of subcontracted construction work, as Spark jobs.

From payment certificates, invoices, payables documents, subcontracts and
projects the jobs find work certified in one month but invoiced in another
(accruals), list subcontracts with open retention balances, convert both to
local currency, and match them to the provisions ledger by company, project
and period.
"""

from closekit.config import CloseConfig

__all__ = ["CloseConfig"]
