"""Names and folders of the retail tables that the tests read."""

from __future__ import annotations

import os

TABLES = ("invoice_lines", "landing_lines", "redelivered_lines", "customer_accounts", "account_changes")


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
